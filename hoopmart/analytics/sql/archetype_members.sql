SELECT season_start_year, usage_tier, impact_tier, shooting_efficiency_tier, player_name, team, games_in_archetype
FROM player_modal_archetype
ORDER BY 1, 2, 3, 4, games_in_archetype DESC, player_name NULLS LAST, team
