SELECT season_start_year, player_name, team, usage_tier, impact_tier, shooting_efficiency_tier,
    count(*) AS games_in_archetype
FROM long_games
WHERE usage_tier <> 'Insufficient Minutes'
GROUP BY 1, 2, 3, 4, 5, 6
QUALIFY row_number() OVER (
    PARTITION BY season_start_year, player_name, team
    ORDER BY count(*) DESC, usage_tier, impact_tier, shooting_efficiency_tier) = 1
