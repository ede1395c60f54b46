SELECT season_start_year,
    (row_number() OVER (PARTITION BY season_start_year ORDER BY game_date DESC, game_id))::INT AS place,
    game_id, game_date, home_team, visitor_team, home_points, visitor_points, winning_team,
    point_differential, game_competitiveness_tier
FROM conformed_games
QUALIFY place <= 25
