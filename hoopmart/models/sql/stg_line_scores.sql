SELECT game_id, team,
    ifnull(q1, 0) AS q1_points, ifnull(q2, 0) AS q2_points,
    ifnull(q3, 0) AS q3_points, ifnull(q4, 0) AS q4_points,
    ifnull(ot1, 0) AS ot1_points, ifnull(ot2, 0) AS ot2_points, ifnull(ot3, 0) AS ot3_points,
    total AS total_points,
    q1_points + q2_points AS first_half_points,
    q3_points + q4_points AS second_half_points,
    first_half_points + second_half_points AS regulation_points,
    ot1_points + ot2_points + ot3_points AS overtime_points,
    ot1_points > 0 AS had_ot1, ot2_points > 0 AS had_ot2, ot3_points > 0 AS had_ot3,
    q2_points - q1_points AS q2_momentum,
    q3_points - q2_points AS q3_momentum,
    q4_points - q3_points AS q4_momentum,
    greatest(q1_points, q2_points, q3_points, q4_points) AS max_quarter_score,
    least(q1_points, q2_points, q3_points, q4_points) AS min_quarter_score,
    CASE max_quarter_score
        WHEN q1_points THEN 'Q1'
        WHEN q2_points THEN 'Q2'
        WHEN q3_points THEN 'Q3'
        ELSE 'Q4' END AS best_quarter
FROM line_scores
WHERE deleted_at IS NULL AND game_id IS NOT NULL AND team IS NOT NULL
