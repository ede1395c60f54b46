SELECT md5(game_id || '-' || player_id) AS player_game_key, player_key, team_key,
    replace(game_date::TEXT, '-', '')::INT AS date_key, season_key, arena_key, archetype_key, game_id,
    minutes_played, points, assists, total_rebounds, steals, blocks, turnovers, plus_minus, net_rating,
    box_plus_minus, field_goals_made, field_goals_attempted, three_pointers_made,
    three_pointers_attempted, true_shooting_pct, effective_fg_pct, usage_pct,
    offensive_rating, defensive_rating, game_date
FROM int_player_performance
NATURAL LEFT JOIN dim_player_game_archetypes
LEFT JOIN dim_players USING (player_id)
LEFT JOIN dim_teams ON team_abbr = team
LEFT JOIN dim_seasons USING (season_start_year)
LEFT JOIN (SELECT game_id, arena_key FROM game_keys) USING (game_id)
