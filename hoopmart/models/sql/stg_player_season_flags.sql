SELECT game_id, player_id, team, minutes_played, minutes_quartile, usage_quartile, bpm_quartile,
    is_extreme_minutes, is_starter_minutes, is_meaningful_minutes, is_extreme_usage, is_high_usage,
    is_elite_impact, is_positive_impact, is_versatile, is_defensive_specialist, is_three_and_d
FROM player_season_metrics
