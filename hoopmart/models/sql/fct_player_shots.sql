SELECT md5(shot_id || '-' || shot_source) AS shot_key, player_key,
    (SELECT team_key FROM dim_teams WHERE team_abbr = team) AS team_key,
    (SELECT team_key FROM dim_teams WHERE team_abbr = opponent) AS opponent_key,
    date_key, season_key, game_id,
    s.* EXCLUDE (game_id, player_id, team, opponent, game_date, season_start_year, game_had_overtime, has_game_match),
    is_made::INT AS shot_made_flag, 1 - is_made::INT AS shot_missed_flag, game_date
FROM int_player_shots_enriched AS s JOIN game_keys USING (game_id) LEFT JOIN dim_players USING (player_id)
