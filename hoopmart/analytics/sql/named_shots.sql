-- The charted shots of known games, with the shooter's present name; `player_key` is null if unknown.
SELECT s.*, game_id, player_key, player_name
FROM stg_player_shot_charts AS s
JOIN (SELECT shot_id, game_id FROM match_shots_to_games WHERE has_game_match) USING (shot_id)
LEFT JOIN dim_players USING (player_id)
