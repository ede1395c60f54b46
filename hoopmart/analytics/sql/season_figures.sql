-- Every per-season figure of the conformed games. A cast to nine decimals settles near-halves.
SELECT season_start_year, season_display, count(*) AS total_games,
    count(*) FILTER (is_overtime) AS overtime_games,
    count(*) FILTER (is_playoff) AS playoff_games,
    count(*) FILTER (is_home_team_winner) AS home_wins,
    count(*) FILTER (point_differential <= 5) AS clutch_games,
    count(*) FILTER (point_differential BETWEEN 6 AND 10) AS competitive_games,
    count(*) FILTER (point_differential BETWEEN 11 AND 20) AS decisive_games,
    count(*) FILTER (point_differential > 20) AS blowout_games,
    min(game_date) AS first_game, max(game_date) AS last_game,
    round(avg(total_points)::DECIMAL(30, 9), 1)::DOUBLE AS avg_total_points,
    round(avg(point_differential)::DECIMAL(30, 9), 1)::DOUBLE AS avg_margin,
    round(avg(100 * is_home_team_winner::INT)::DECIMAL(30, 9), 1)::DOUBLE AS home_win_pct,
    round(avg(100 * is_overtime::INT)::DECIMAL(30, 9), 1)::DOUBLE AS ot_pct,
    round(avg(if(point_differential <= 5, 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS clutch_pct,
    round(avg(if(point_differential >= 20, 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS blowout_pct
FROM conformed_games JOIN dim_seasons USING (season_start_year)
GROUP BY ALL
