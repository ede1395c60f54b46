SELECT season_start_year,
    ortg[1] AS ortg_p10, ortg[2] AS ortg_q1, ortg[3] AS ortg_median, ortg[4] AS ortg_q3, ortg[5] AS ortg_p90,
    drtg[1] AS drtg_p10, drtg[2] AS drtg_q1, drtg[3] AS drtg_median, drtg[4] AS drtg_q3, drtg[5] AS drtg_p90,
    tpar[1] AS tpar_p10, tpar[2] AS tpar_q1, tpar[3] AS tpar_median, tpar[4] AS tpar_q3, tpar[5] AS tpar_p90,
    ast[1] AS ast_p10, ast[2] AS ast_q1, ast[3] AS ast_median, ast[4] AS ast_q3, ast[5] AS ast_p90,
    orb[1] AS orb_p10, orb[2] AS orb_q1, orb[3] AS orb_median, orb[4] AS orb_q3, orb[5] AS orb_p90,
    drb[1] AS drb_p10, drb[2] AS drb_q1, drb[3] AS drb_median, drb[4] AS drb_q3, drb[5] AS drb_p90,
    tov[1] AS tov_p10, tov[2] AS tov_q1, tov[3] AS tov_median, tov[4] AS tov_q3, tov[5] AS tov_p90,
    sb[1] AS stl_blk_p10, sb[2] AS stl_blk_q1, sb[3] AS stl_blk_median, sb[4] AS stl_blk_q3, sb[5] AS stl_blk_p90,
    ts[1] AS ts_p10, ts[2] AS ts_q1, ts[3] AS ts_median, ts[4] AS ts_q3, ts[5] AS ts_p90,
    ftr[1] AS ftr_p10, ftr[2] AS ftr_q1, ftr[3] AS ftr_median, ftr[4] AS ftr_q3, ftr[5] AS ftr_p90
FROM team_cut_lists
