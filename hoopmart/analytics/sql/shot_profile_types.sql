SELECT season_start_year, shot_profile_type, count(*) AS player_games,
    round(avg(100 * true_shooting_pct)::DECIMAL(30, 9), 1)::DOUBLE AS avg_ts,
    round(avg(total_points)::DECIMAL(30, 9), 1)::DOUBLE AS avg_pts
FROM fct_player_game_shooting JOIN dim_seasons USING (season_key)
GROUP BY ALL
