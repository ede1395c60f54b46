SELECT (row_number() OVER (ORDER BY bpm DESC NULLS LAST, player_name NULLS LAST, team))::INT AS place,
    player_name, team, games, ppg, apg, rpg, bpm AS avg_bpm, avg_usage, ts_pct, net_rtg AS avg_net_rating,
    double_doubles, triple_doubles
FROM player_leaderboard
WHERE season_start_year = (SELECT max(season_start_year) FROM int_player_performance)
QUALIFY place <= 30
