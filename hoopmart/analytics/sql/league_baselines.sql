SELECT season_start_year, mean_off_rtg, mean_def_rtg, median_ts_pct, median_usage, median_clutch_pct
FROM dim_seasons
NATURAL LEFT JOIN (
    SELECT season_start_year, avg(off_rtg) AS mean_off_rtg, avg(def_rtg) AS mean_def_rtg
    FROM team_four_factors GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT season_start_year, median(ts_pct) AS median_ts_pct, median(avg_usage) AS median_usage
    FROM player_leaderboard GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT season_start_year, median(clutch_pct) AS median_clutch_pct FROM clutch_leaders GROUP BY ALL)
