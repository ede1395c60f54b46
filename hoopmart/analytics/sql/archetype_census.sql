SELECT season_start_year, usage_tier, impact_tier, shooting_efficiency_tier, count(player_name) AS players
FROM player_modal_archetype
GROUP BY ALL
HAVING players >= 2
ORDER BY 1, players DESC, 2, 3, 4
