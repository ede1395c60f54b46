SELECT season_start_year,
    m[1] AS min_p5, m[2] AS min_q1, m[3] AS min_median, m[4] AS min_q3, m[5] AS min_p90, m[6] AS min_p95,
    u[1] AS usg_p5, u[2] AS usg_q1, u[3] AS usg_median, u[4] AS usg_q3, u[5] AS usg_p90, u[6] AS usg_p95,
    b[1] AS bpm_p5, b[2] AS bpm_q1, b[3] AS bpm_median, b[4] AS bpm_q3, b[5] AS bpm_p90, b[6] AS bpm_p95,
    t[1] AS ts_p5, t[2] AS ts_q1, t[3] AS ts_median, t[4] AS ts_q3, t[5] AS ts_p90, t[6] AS ts_p95
FROM player_cut_lists
