SELECT z.*, count(shot_id) AS charted_shots
FROM shot_zones AS z LEFT JOIN stg_player_shot_charts USING (shot_distance_zone)
GROUP BY ALL
