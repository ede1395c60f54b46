SELECT game_id, game_date, home_points, visitor_points, total_points, point_differential, is_overtime,
    is_playoff, game_competitiveness_tier, is_home_team_winner, home_team, visitor_team, winning_team
FROM conformed_games
ORDER BY game_date DESC, game_id
