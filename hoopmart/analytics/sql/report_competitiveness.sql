SELECT game_competitiveness_tier, count(*) AS games FROM conformed_games GROUP BY ALL ORDER BY 2 DESC, 1
