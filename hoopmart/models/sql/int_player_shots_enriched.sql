WITH charted AS (
    SELECT shot_id, 'shot_chart' AS shot_source, NULL::BIGINT AS ft_number, m.* EXCLUDE (shot_id),
        s.* EXCLUDE (shot_id, player_id, team, opponent, game_date, season_start_year), false AS is_free_throw
    FROM match_shots_to_games AS m JOIN stg_player_shot_charts AS s USING (shot_id)
), appearances AS (
    SELECT DISTINCT m.* EXCLUDE (shot_id), date_text
    FROM match_shots_to_games AS m JOIN stg_player_shot_charts USING (shot_id)
), throws AS (
    SELECT appearances.*, unnest(
        [{'is_made': true, 'ft_number': n} FOR n IN range(1, free_throws_made + 1)]
        || [{'is_made': false, 'ft_number': n} FOR n IN range(1, free_throws_attempted - free_throws_made + 1)],
        recursive := true)
    FROM appearances JOIN stg_player_game_basic_stats USING (game_id, player_id)
    WHERE did_play AND free_throws_attempted > 0
), hashed AS (
    SELECT *, md5(array_to_string(
        [length(part) || ':' || part FOR part IN [game_id, player_id, is_made::TEXT, ft_number::TEXT]], '-')) AS digest
    FROM throws
)
SELECT * EXCLUDE (date_text) FROM charted
UNION ALL BY NAME
SELECT * EXCLUDE (date_text, digest),
    -- The digest's first 64 bits as a signed number, with the sign bit set.
    (('0x' || digest[:16])::UBIGINT::HUGEINT % 9223372036854775808 - 9223372036854775808)::BIGINT AS shot_id,
    'box_score_ft' AS shot_source, true AS is_free_throw, 'free-throw' AS shot_type, 0 AS quarter_number,
    1 AS shot_point_value, 15 AS distance_ft, 'Free Throw (15 ft)' AS shot_distance_zone,
    is_made::INT AS points_generated, false AS is_three_pointer, false AS is_overtime_shot,
    false AS is_clutch_shot
FROM hashed
