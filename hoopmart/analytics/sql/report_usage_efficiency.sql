SELECT player_name, team, games, avg_usage, ts_pct AS efficiency, ppg
FROM player_leaderboard
WHERE season_start_year = (SELECT max(season_start_year) FROM int_player_performance)
ORDER BY avg_usage DESC NULLS LAST, player_name NULLS LAST, team
