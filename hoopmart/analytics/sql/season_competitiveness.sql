SELECT season_start_year, game_competitiveness_tier, count(*) AS games
FROM conformed_games
GROUP BY ALL
ORDER BY 1, 3 DESC, 2
