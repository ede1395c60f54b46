SELECT least(home_team, visitor_team) AS team_a, greatest(home_team, visitor_team) AS team_b,
    row_number() OVER (PARTITION BY team_a, team_b ORDER BY game_date DESC, game_id) AS meeting_number,
    game_id, season_start_year, game_date, home_team, visitor_team, home_points, visitor_points, winning_team,
    point_differential, game_competitiveness_tier
FROM conformed_games
WHERE home_team <> visitor_team
