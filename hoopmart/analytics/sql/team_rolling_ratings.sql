WITH averaged AS (
    SELECT season_start_year, team, row_number() OVER recent AS game_number, game_id, game_date, opponent_team,
        game_result, points, offensive_rating, defensive_rating, net_rating, pace,
        avg(net_rating) OVER recent AS rolling_net_rtg,
        avg(offensive_rating) OVER recent AS rolling_off,
        avg(defensive_rating) OVER recent AS rolling_def
    FROM int_team_performance
    WHERE season_start_year IS NOT NULL
    WINDOW recent AS (
        PARTITION BY season_start_year, team
        ORDER BY game_date, game_id, points, offensive_rating NULLS LAST, defensive_rating NULLS LAST, pace
        ROWS 9 PRECEDING)
)
SELECT season_start_year, team, game_number, game_id, game_date, opponent_team, game_result, points,
    round(offensive_rating::DECIMAL(30, 9), 1)::DOUBLE AS offensive_rating,
    round(defensive_rating::DECIMAL(30, 9), 1)::DOUBLE AS defensive_rating,
    round(net_rating::DECIMAL(30, 9), 1)::DOUBLE AS net_rating,
    round(pace::DECIMAL(30, 9), 1)::DOUBLE AS pace,
    round(rolling_net_rtg::DECIMAL(30, 9), 1)::DOUBLE AS rolling_net_rtg,
    round(rolling_off::DECIMAL(30, 9), 1)::DOUBLE AS rolling_off,
    round(rolling_def::DECIMAL(30, 9), 1)::DOUBLE AS rolling_def
FROM averaged
