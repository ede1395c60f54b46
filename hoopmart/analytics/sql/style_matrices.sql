SELECT season_start_year, matrix, style, ball_movement_style, count(*) AS games,
    round(avg(if(game_result = 'W', 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS win_pct
FROM int_team_performance
    UNPIVOT INCLUDE NULLS (style FOR matrix IN (shot_selection_style AS offense, defensive_activity AS defense))
WHERE season_start_year IS NOT NULL
GROUP BY ALL
