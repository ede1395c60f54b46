SELECT season_start_year, season_display, avg_pace, avg_total_points AS avg_points, avg_efg_pct
FROM report_pace_and_scoring
ORDER BY 1
