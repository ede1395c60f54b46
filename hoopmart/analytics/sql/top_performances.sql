SELECT season_start_year,
    (row_number() OVER (
        PARTITION BY season_start_year
        ORDER BY points DESC, game_id, player_id, team, player_name NULLS LAST, assists, total_rebounds))::INT AS place,
    game_id, player_id, player_name, team, game_date, points, assists, total_rebounds
FROM int_player_performance
WHERE season_start_year IS NOT NULL
QUALIFY place <= 5
