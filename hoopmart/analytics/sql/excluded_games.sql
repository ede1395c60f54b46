SELECT game_id, listed.game_date, listed.home_team, listed.visitor_team,
    CASE WHEN deleted_at IS NOT NULL THEN 'deleted'
        WHEN season_start_year IS NULL THEN 'incomplete'
        WHEN coded.home_team IS NULL THEN 'unknown_home_team'
        WHEN coded.visitor_team IS NULL THEN 'unknown_visitor_team'
        WHEN point_differential = 0 THEN 'tied'
        ELSE 'unscored' END AS reason
FROM games AS listed
LEFT JOIN resolved_games AS coded USING (game_id)
ANTI JOIN conformed_games USING (game_id)
