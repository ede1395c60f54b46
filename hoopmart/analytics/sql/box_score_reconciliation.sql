SELECT game_id, team_location, team, points_for AS game_points,
    line_points, team_points, player_points, team_attempts, charted_attempts,
    (line_points = points_for AND team_points = points_for AND player_points = points_for) IS TRUE AS points_agree,
    charted_attempts = team_attempts AS chart_agrees
FROM game_sides
NATURAL LEFT JOIN (
    SELECT game_id, team, sum(total_points)::BIGINT AS line_points FROM stg_line_scores GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT game_id, team, sum(points)::BIGINT AS team_points, sum(field_goals_attempted)::BIGINT AS team_attempts
    FROM stg_team_game_basic_stats GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT game_id, team, sum(points)::BIGINT AS player_points
    FROM stg_player_game_basic_stats WHERE did_play GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT game_id, team, count(*) AS charted_attempts FROM match_shots_to_games GROUP BY ALL)
