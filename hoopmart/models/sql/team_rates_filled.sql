-- Undeleted advanced team rows under their warehouse names, with nulls filled.
SELECT game_id, team, ifnull(mp, 240) AS minutes_played,
    ifnull(ts_percent, 0) AS true_shooting_pct, ifnull(efg_percent, 0) AS effective_fg_pct,
    ifnull(three_p_ar, 0) AS three_point_attempt_rate, ifnull(f_tr, 0) AS free_throw_rate,
    ifnull(orb_percent, 0) AS offensive_rebound_pct, ifnull(drb_percent, 0) AS defensive_rebound_pct,
    ifnull(trb_percent, 0) AS total_rebound_pct, ifnull(ast_percent, 0) AS assist_pct,
    ifnull(stl_percent, 0) AS steal_pct, ifnull(blk_percent, 0) AS block_pct,
    ifnull(tov_percent, 0) AS turnover_pct, ifnull(usg_percent, 100) AS usage_pct,
    ifnull(o_rtg, 0) AS offensive_rating, ifnull(d_rtg, 0) AS defensive_rating,
    offensive_rating - defensive_rating AS net_rating
FROM team_game_adv_stats
WHERE deleted_at IS NULL AND game_id IS NOT NULL AND team IS NOT NULL
