WITH box AS (
    SELECT b.* FROM stg_player_game_basic_stats AS b
    JOIN stg_games USING (game_id) JOIN valid_codes USING (season_start_year, team)
    WHERE did_play
), rates AS (
    SELECT a.* EXCLUDE (team, player_name, minutes_played) FROM player_season_metrics AS a
    JOIN stg_games USING (game_id) JOIN valid_codes USING (season_start_year, team)
), outcomes AS (
    SELECT * FROM resolved_games WHERE home_team IS NOT NULL AND winning_team IS NOT NULL
)
SELECT game_id, player_id, player_name, team, game_date, season_start_year, is_playoff,
    if(team = winning_team, 'W', 'L') AS game_result, if(team = home_team, 'HOME', 'AWAY') AS team_location,
    minutes_played, points, assists, total_rebounds, steals, blocks, turnovers, plus_minus,
    net_rating, box_plus_minus, field_goals_made, field_goals_attempted, field_goal_pct,
    three_pointers_made, three_pointers_attempted, three_point_pct,
    true_shooting_pct, effective_fg_pct, usage_pct, offensive_rating, defensive_rating,
    usage_tier, impact_tier, shooting_efficiency_tier, minutes_based_role,
    is_double_double, is_triple_double, is_versatile, is_defensive_specialist, is_three_and_d
FROM box LEFT JOIN rates USING (game_id, player_id) LEFT JOIN outcomes USING (game_id)
