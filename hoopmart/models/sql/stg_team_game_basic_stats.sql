-- Source abbreviations under their warehouse names, with nulls filled, and the rates built on them.
SELECT game_id, team, ifnull(mp, 240) AS minutes_played,
    ifnull(fg, 0) AS field_goals_made, ifnull(fga, 0) AS field_goals_attempted,
    ifnull(fg_percent, 0) AS field_goal_pct,
    ifnull(three_p, 0) AS three_pointers_made, ifnull(three_pa, 0) AS three_pointers_attempted,
    ifnull(three_p_percent, 0) AS three_point_pct,
    ifnull(ft, 0) AS free_throws_made, ifnull(fta, 0) AS free_throws_attempted,
    ifnull(ft_percent, 0) AS free_throw_pct,
    ifnull(orb, 0) AS offensive_rebounds, ifnull(drb, 0) AS defensive_rebounds,
    ifnull(trb, 0) AS total_rebounds, ifnull(ast, 0) AS assists, ifnull(stl, 0) AS steals,
    ifnull(blk, 0) AS blocks, ifnull(tov, 0) AS turnovers, ifnull(pf, 0) AS personal_fouls,
    ifnull(pts, 0) AS points,
    field_goals_made - three_pointers_made AS two_pointers_made,
    field_goals_attempted - three_pointers_attempted AS two_pointers_attempted,
    if(two_pointers_attempted > 0, two_pointers_made / two_pointers_attempted, 0) AS two_point_pct,
    (plays - offensive_rebounds)::DOUBLE AS possessions_estimate,
    if(minutes_played > 0, 240 * possessions_estimate / minutes_played, 0) AS pace,
    if(fga > 0, (field_goals_made + three_pointers_made / 2) / fga, 0) AS effective_fg_pct,
    if(plays > 0, turnovers / plays::DOUBLE, 0) AS turnover_rate,
    if(rebounds > 0, offensive_rebounds / rebounds, 0) AS offensive_rebound_rate,
    if(fga > 0, free_throws_attempted / fga, 0) AS free_throw_rate,
    if(turnovers > 0, assists / turnovers, 0) AS ast_to_tov_ratio,
    if(possessions_estimate > 0, points / possessions_estimate, 0) AS points_per_possession,
    if(fga > 0, three_pointers_attempted / fga, 0) AS three_point_rate
FROM (
    SELECT *, ifnull(fga, 0) + 0.44 * ifnull(fta, 0) + ifnull(tov, 0) AS plays,
        ifnull(orb, 0) + ifnull(drb, 0) AS rebounds
    FROM team_game_basic_stats
)
WHERE deleted_at IS NULL AND game_id IS NOT NULL AND team IS NOT NULL
