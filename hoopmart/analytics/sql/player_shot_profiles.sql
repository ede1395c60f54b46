SELECT season_start_year, player_name, count(*) AS games,
    round(avg(100 * three_point_rate)::DECIMAL(30, 9), 1)::DOUBLE AS three_rate,
    round(avg(100 * at_rim_rate)::DECIMAL(30, 9), 1)::DOUBLE AS rim_rate,
    round(avg(100 * mid_range_rate)::DECIMAL(30, 9), 1)::DOUBLE AS mid_rate,
    round(avg(avg_fg_distance_ft)::DECIMAL(30, 9), 1)::DOUBLE AS avg_dist,
    round(avg(100 * true_shooting_pct)::DECIMAL(30, 9), 1)::DOUBLE AS ts_pct
FROM fct_player_game_shooting JOIN dim_seasons USING (season_key) JOIN dim_players USING (player_key)
WHERE fg_attempts >= 10
GROUP BY ALL
HAVING games >= 20
