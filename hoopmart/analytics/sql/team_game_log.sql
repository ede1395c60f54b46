SELECT * EXCLUDE (game_number, rolling_net_rtg, rolling_off, rolling_def)
FROM team_rolling_ratings
ORDER BY season_start_year, team, game_date DESC, game_number
