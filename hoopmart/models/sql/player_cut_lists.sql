-- Each season's six cut points of minutes (m), usage (u), box plus-minus (b) and true shooting (t).
SELECT season_start_year,
    quantile_cont(COLUMNS(* EXCLUDE (season_start_year)), [0.05, 0.25, 0.5, 0.75, 0.9, 0.95])
FROM (
    SELECT season_start_year, minutes_played AS m, usage_pct AS u, box_plus_minus AS b, true_shooting_pct AS t
    FROM stg_player_game_adv_stats JOIN stg_games USING (game_id)
)
GROUP BY season_start_year
