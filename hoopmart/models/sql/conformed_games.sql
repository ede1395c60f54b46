SELECT * EXCLUDE (is_overtime), home_points > visitor_points AS is_home_team_winner, is_overtime,
    CASE WHEN point_differential <= 5 THEN 'Clutch Game'
        WHEN point_differential <= 10 THEN 'Competitive'
        WHEN point_differential <= 20 THEN 'Decisive'
        ELSE 'Blowout' END AS game_competitiveness_tier
FROM resolved_games
WHERE point_differential > 0 AND home_team IS NOT NULL AND visitor_team IS NOT NULL
