SELECT md5(game_id || '-' || team) AS team_game_key,
    (SELECT team_key FROM dim_teams WHERE team_abbr = team) AS team_key,
    date_key, season_key, arena_key,
    (SELECT team_key FROM dim_teams WHERE team_abbr = opponent_team) AS opponent_key,
    game_id, team = home_team AS is_home_team, points, offensive_rating, defensive_rating, net_rating, pace,
    effective_fg_pct, turnover_rate, offensive_tier, defensive_tier, g.game_date
FROM int_team_performance LEFT JOIN conformed_games AS g USING (game_id) LEFT JOIN game_keys USING (game_id)
