WITH busiest AS (
    SELECT season_start_year, arg_min(player_name, place) AS player_name FROM shot_volume_leaders
    WHERE player_name IS NOT NULL
    GROUP BY ALL
)
SELECT season_start_year, player_name, shot_id, game_id, shot_x_coordinate AS x, shot_y_coordinate AS y,
    shot_distance_zone, distance_ft, quarter_number, if(is_made, 'Made', 'Missed') AS outcome
FROM named_shots JOIN busiest USING (season_start_year, player_name)
