-- Each conformed game twice, once from each team's point of view.
SELECT *, 'HOME' AS team_location, home_team AS team, visitor_team AS opponent,
    home_points AS points_for, visitor_points AS points_against
FROM conformed_games
UNION ALL
SELECT *, 'AWAY', visitor_team, home_team, visitor_points, home_points FROM conformed_games
