SELECT season_start_year, shot_distance_zone, zone_group, zone_order,
    count(*) AS attempts, count(*) FILTER (is_made) AS makes,
    round(avg(100 * is_made::INT)::DECIMAL(30, 9), 1)::DOUBLE AS fg_pct,
    round(avg(shot_point_value * is_made::INT)::DECIMAL(30, 9), 3)::DOUBLE AS pts_per_shot
FROM int_player_shots_enriched JOIN shot_zones USING (shot_distance_zone)
WHERE has_game_match
GROUP BY ALL
