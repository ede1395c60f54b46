SELECT id AS shot_id, player_id, team, opponent, date_text, game_date,
    year(game_date - INTERVAL 9 MONTH)::INT AS season_start_year,
    CASE left(qtr, 3) WHEN '1st' THEN 1 WHEN '2nd' THEN 2 WHEN '3rd' THEN 3 WHEN '4th' THEN 4
        ELSE if('ot' IN lower(qtr), 5, NULL) END AS quarter_number,
    ('ot' IN lower(qtr)) IS TRUE AS is_overtime_shot,
    try_cast(60 * try_cast(clock.minutes AS DOUBLE) + try_cast(clock.seconds AS DOUBLE) AS INT)
        AS seconds_remaining_in_quarter,
    left_px AS shot_x_coordinate, top_px AS shot_y_coordinate,
    shot_result IS TRUE AS is_made, shot_type,
    CASE shot_type WHEN '3-pointer' THEN 3 WHEN '2-pointer' THEN 2 END AS shot_point_value,
    shot_point_value IS NOT DISTINCT FROM 3 AS is_three_pointer,
    feet AS distance_ft,
    (SELECT arg_min(shot_distance_zone, zone_order) FROM shot_zones
        WHERE feet <= max_distance_ft OR zone_order = 6) AS shot_distance_zone,
    is_made::INT * ifnull(shot_point_value, 0) AS points_generated,
    has_lead IS TRUE AS team_had_lead,
    ifnull(team_score, 0) AS team_score_at_shot, ifnull(opponent_team_score, 0) AS opponent_score_at_shot,
    team_score_at_shot - opponent_score_at_shot AS score_margin_at_shot,
    (quarter_number = 4 AND seconds_remaining_in_quarter <= 300 AND score_margin_at_shot BETWEEN -5 AND 5)
        IS TRUE AS is_clutch_shot
FROM (
    SELECT *, ifnull(distance_ft, 0) AS feet,
        regexp_extract(time_remaining, '^(\d+):(\d+)$', ['minutes', 'seconds']) AS clock
    FROM player_shot_charts LEFT JOIN dates_by_text USING (date_text)
)
WHERE deleted_at IS NULL AND id IS NOT NULL AND player_id IS NOT NULL
    AND date_text IS NOT NULL AND team IS NOT NULL
