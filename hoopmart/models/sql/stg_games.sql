SELECT game_id, home_team, visitor_team, game_date,
    year(game_date)::INT AS season_year,
    (year(game_date) - (month(game_date) < 10)::INT)::INT AS season_start_year,
    month(game_date)::INT AS game_month,
    day(game_date)::INT AS game_day,
    dayname(game_date) AS game_day_of_week,
    is_playoff, start_time_et,
    CASE WHEN start_time_et GLOB '*[78]:*p*' THEN 'Prime Time'
        WHEN start_time_et GLOB '*[123]:*p*' THEN 'Afternoon'
        ELSE 'Late Night' END AS game_time_slot,
    arena, home_pts AS home_points, visitor_pts AS visitor_points,
    CASE WHEN home_won THEN home_team WHEN visitor_won THEN visitor_team END AS winning_team,
    CASE WHEN home_won THEN visitor_team WHEN visitor_won THEN home_team END AS losing_team,
    CASE WHEN home_won THEN 'HOME' WHEN visitor_won THEN 'AWAY' END AS winner_location,
    abs(home_pts - visitor_pts) AS point_differential,
    home_pts + visitor_pts AS total_points,
    game_duration,
    game_id IN (SELECT game_id FROM stg_line_scores WHERE overtime_points > 0) AS is_overtime,
    box_score_url
FROM (SELECT *, home_pts > visitor_pts AS home_won, home_pts < visitor_pts AS visitor_won FROM games)
WHERE deleted_at IS NULL AND game_id IS NOT NULL AND game_date IS NOT NULL
    AND home_team IS NOT NULL AND visitor_team IS NOT NULL
