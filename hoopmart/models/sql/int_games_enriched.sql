WITH best AS (
    SELECT DISTINCT ON (game_id, team) game_id, team, offensive_rating, defensive_rating, net_rating, pace,
        effective_fg_pct, turnover_rate, offensive_tier, defensive_tier
    FROM int_team_performance
    ORDER BY ALL DESC NULLS LAST
)
SELECT game_id, game_date, season_start_year, is_playoff, arena,
    (SELECT min(city) FROM arena_maps WHERE arena_name = arena) AS arena_city,
    home_team, visitor_team, winning_team, home_points, visitor_points, point_differential, total_points,
    is_overtime, home.* EXCLUDE (game_id, home_team), visitor.* EXCLUDE (game_id, visitor_team),
    (home_pace + visitor_pace) / 2 AS matchup_pace
FROM conformed_games
LEFT JOIN (SELECT game_id, COLUMNS(* EXCLUDE (game_id)) AS 'home_\0' FROM best) AS home
    USING (game_id, home_team)
LEFT JOIN (SELECT game_id, COLUMNS(* EXCLUDE (game_id)) AS 'visitor_\0' FROM best) AS visitor
    USING (game_id, visitor_team)
