WITH box AS (
    SELECT b.* FROM stg_team_game_basic_stats AS b
    JOIN stg_games USING (game_id) JOIN valid_codes USING (season_start_year, team)
)
SELECT game_id, team, game_date, season_start_year, is_playoff,
    if(team = winning_team, 'W', 'L') AS game_result,
    if(team = home_team, visitor_team, home_team) AS opponent_team,
    points, rates.* LIKE '%_rating', pace,
    box.effective_fg_pct, turnover_rate, offensive_rebound_rate, box.free_throw_rate,
    offensive_tier, defensive_tier, shot_selection_style, ball_movement_style, ball_security_tier,
    defensive_activity
FROM box
LEFT JOIN stg_team_game_adv_stats AS rates USING (game_id, team)
LEFT JOIN conformed_games USING (game_id)
