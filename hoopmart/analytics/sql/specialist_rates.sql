SELECT season_start_year, player_name, team, count(*) AS games,
    round(avg(points)::DECIMAL(30, 9), 1)::DOUBLE AS ppg,
    round(avg(box_plus_minus)::DECIMAL(30, 9), 2)::DOUBLE AS bpm,
    round(avg(if(is_versatile, 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS versatile_pct,
    round(avg(if(is_defensive_specialist, 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS defensive_specialist_pct,
    round(avg(if(is_three_and_d, 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS three_and_d_pct
FROM long_games
GROUP BY ALL
HAVING games >= 20
