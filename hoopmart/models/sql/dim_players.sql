SELECT DISTINCT ON (player_id) md5(player_id) AS player_key, player_id, player_name
FROM stg_player_game_basic_stats LEFT JOIN stg_games USING (game_id)
ORDER BY game_date DESC NULLS LAST, game_id, player_name NULLS LAST
