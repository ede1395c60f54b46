SELECT season_start_year, (game_date - (isodow(game_date) - 1)::INT)::TEXT AS week_start, count(*) AS games,
    round(avg(total_points)::DECIMAL(30, 9), 1)::DOUBLE AS avg_pts,
    round(avg(point_differential)::DECIMAL(30, 9), 1)::DOUBLE AS avg_margin
FROM conformed_games
GROUP BY ALL
