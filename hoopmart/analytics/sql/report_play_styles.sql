SELECT shot_selection_style, count(*) AS games,
    round(avg(if(game_result = 'W', 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS win_pct,
    round(avg(offensive_rating)::DECIMAL(30, 9), 1)::DOUBLE AS avg_off_rating
FROM (SELECT * FROM int_team_performance QUALIFY season_start_year = max(season_start_year) OVER ())
GROUP BY ALL
ORDER BY avg_off_rating DESC NULLS LAST, shot_selection_style NULLS LAST
