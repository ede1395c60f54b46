SELECT season_start_year, game_date, count(*) AS games FROM conformed_games GROUP BY ALL
