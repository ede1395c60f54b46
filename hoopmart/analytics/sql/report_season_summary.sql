SELECT season_start_year, season_display, total_games, overtime_games, playoff_games, avg_total_points, avg_margin
FROM season_figures
ORDER BY season_start_year DESC
