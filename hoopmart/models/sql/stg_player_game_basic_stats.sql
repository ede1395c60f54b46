-- Source abbreviations under their warehouse names, with null as 0, and what follows from them.
SELECT game_id, player_id, team, player_name,
    ifnull(status, 'Unknown') AS player_status, player_status = 'Played' AS did_play,
    ifnull(minutes_in_hundredths, 0)::DECIMAL(10, 2) AS minutes_played,
    ifnull(fg, 0) AS field_goals_made, ifnull(fga, 0) AS field_goals_attempted,
    ifnull(fg_percent, 0) AS field_goal_pct,
    ifnull(three_p, 0) AS three_pointers_made, ifnull(three_pa, 0) AS three_pointers_attempted,
    ifnull(three_p_percent, 0) AS three_point_pct,
    ifnull(ft, 0) AS free_throws_made, ifnull(fta, 0) AS free_throws_attempted,
    ifnull(ft_percent, 0) AS free_throw_pct,
    ifnull(orb, 0) AS offensive_rebounds, ifnull(drb, 0) AS defensive_rebounds,
    ifnull(trb, 0) AS total_rebounds, ifnull(ast, 0) AS assists, ifnull(stl, 0) AS steals,
    ifnull(blk, 0) AS blocks, ifnull(tov, 0) AS turnovers, ifnull(pf, 0) AS personal_fouls,
    ifnull(pts, 0) AS points, ifnull(gm_sc, 0) AS game_score, ifnull(plus_minus, 0) AS plus_minus,
    field_goals_made - three_pointers_made AS two_pointers_made,
    field_goals_attempted - three_pointers_attempted AS two_pointers_attempted,
    if(two_pointers_attempted > 0, two_pointers_made / two_pointers_attempted, 0) AS two_point_pct,
    if(field_goals_attempted > 0, points / field_goals_attempted, 0) AS points_per_shot,
    double_figures >= 2 AS is_double_double,
    double_figures >= 3 AS is_triple_double,
    ifnull(clock_minutes >= 20, false) AS likely_starter
FROM (
    SELECT *, len([figure FOR figure IN [pts, trb, ast, stl, blk] IF figure >= 10]) AS double_figures
    FROM player_game_basic_stats LEFT JOIN minutes_by_text USING (mp)
)
WHERE deleted_at IS NULL AND game_id IS NOT NULL AND player_id IS NOT NULL
