-- The date, season and arena keys of each conformed game.
SELECT game_id, date_key, season_key, arena_key
FROM conformed_games
JOIN dim_dates ON full_date = game_date
JOIN dim_seasons USING (season_start_year)
LEFT JOIN (SELECT arena_name AS arena, min(city) AS city FROM arena_maps GROUP BY ALL) USING (arena)
LEFT JOIN dim_arenas ON arena_name = arena AND arena_city = city
