WITH charted AS (
    SELECT game_id,
        if(team_location = 'HOME', team_score, opponent_team_score) AS home,
        if(team_location = 'HOME', opponent_team_score, team_score) AS visitor
    FROM match_shots_to_games JOIN player_shot_charts ON id = shot_id
    WHERE has_game_match AND team_score IS NOT NULL AND opponent_team_score IS NOT NULL
), states AS (
    SELECT * FROM charted
    UNION
    SELECT game_id, home_points, visitor_points FROM conformed_games SEMI JOIN charted USING (game_id)
), changes AS (
    SELECT game_id FROM states WHERE home <> visitor
    QUALIFY (home > visitor) <> lag(home > visitor) OVER (PARTITION BY game_id ORDER BY home + visitor, home)
)
SELECT game_id, game_date, home_team, visitor_team, count(*) AS score_states,
    count(*) FILTER (home = visitor AND home > 0) AS times_tied,
    (SELECT count(*) FROM changes WHERE changes.game_id = states.game_id) AS lead_changes,
    greatest(0, max(home - visitor)) AS largest_home_lead,
    greatest(0, max(visitor - home)) AS largest_visitor_lead,
    if(is_home_team_winner, largest_visitor_lead, largest_home_lead) AS deficit_overcome
FROM states JOIN conformed_games USING (game_id)
GROUP BY states.game_id, game_date, home_team, visitor_team, is_home_team_winner
