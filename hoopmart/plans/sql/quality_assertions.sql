WITH null_counts(table_name, column_name, failures) AS (
    SELECT 'games', 'game_id', count(*) - count(game_id) FROM games
    UNION ALL SELECT 'line_scores', 'game_id', count(*) - count(game_id) FROM line_scores
    UNION ALL SELECT 'team_game_basic_stats', 'game_id', count(*) - count(game_id) FROM team_game_basic_stats
    UNION ALL SELECT 'team_game_basic_stats', 'team', count(*) - count(team) FROM team_game_basic_stats
    UNION ALL SELECT 'team_game_adv_stats', 'game_id', count(*) - count(game_id) FROM team_game_adv_stats
    UNION ALL SELECT 'team_game_adv_stats', 'team', count(*) - count(team) FROM team_game_adv_stats
    UNION ALL SELECT 'player_game_basic_stats', 'game_id', count(*) - count(game_id) FROM player_game_basic_stats
    UNION ALL SELECT 'player_game_basic_stats', 'player_id', count(*) - count(player_id) FROM player_game_basic_stats
    UNION ALL SELECT 'player_game_adv_stats', 'game_id', count(*) - count(game_id) FROM player_game_adv_stats
    UNION ALL SELECT 'player_game_adv_stats', 'player_id', count(*) - count(player_id) FROM player_game_adv_stats
    UNION ALL SELECT 'stg_games', 'game_id', count(*) - count(game_id) FROM stg_games
    UNION ALL SELECT 'stg_line_scores', 'game_id', count(*) - count(game_id) FROM stg_line_scores
    UNION ALL SELECT 'stg_team_game_basic_stats', 'game_id', count(*) - count(game_id) FROM stg_team_game_basic_stats
    UNION ALL SELECT 'stg_team_game_basic_stats', 'team', count(*) - count(team) FROM stg_team_game_basic_stats
    UNION ALL SELECT 'stg_team_game_adv_stats', 'game_id', count(*) - count(game_id) FROM stg_team_game_adv_stats
    UNION ALL SELECT 'stg_team_game_adv_stats', 'team', count(*) - count(team) FROM stg_team_game_adv_stats
    UNION ALL SELECT 'stg_player_game_basic_stats', 'game_id', count(*) - count(game_id)
        FROM stg_player_game_basic_stats
    UNION ALL SELECT 'stg_player_game_basic_stats', 'player_id', count(*) - count(player_id)
        FROM stg_player_game_basic_stats
    UNION ALL SELECT 'stg_player_game_adv_stats', 'game_id', count(*) - count(game_id) FROM stg_player_game_adv_stats
    UNION ALL SELECT 'stg_player_game_adv_stats', 'player_id', count(*) - count(player_id)
        FROM stg_player_game_adv_stats
    UNION ALL SELECT 'stg_player_season_tiers', 'game_id', count(*) - count(game_id) FROM stg_player_season_tiers
    UNION ALL SELECT 'stg_player_season_tiers', 'player_id', count(*) - count(player_id) FROM stg_player_season_tiers
    UNION ALL SELECT 'int_player_performance', 'game_id', count(*) - count(game_id) FROM int_player_performance
    UNION ALL SELECT 'int_player_performance', 'player_id', count(*) - count(player_id) FROM int_player_performance
    UNION ALL SELECT 'int_team_performance', 'game_id', count(*) - count(game_id) FROM int_team_performance
    UNION ALL SELECT 'int_team_performance', 'team', count(*) - count(team) FROM int_team_performance
    UNION ALL SELECT 'int_games_enriched', 'game_id', count(*) - count(game_id) FROM int_games_enriched
    UNION ALL SELECT 'player_shot_charts', 'id', count(*) - count(id) FROM player_shot_charts
    UNION ALL SELECT 'int_player_shots_enriched', 'shot_id', count(*) - count(shot_id) FROM int_player_shots_enriched
    UNION ALL SELECT 'int_player_shots_enriched', 'player_id', count(*) - count(player_id)
        FROM int_player_shots_enriched
    UNION ALL SELECT 'int_player_shots_enriched', 'shot_source', count(*) - count(shot_source)
        FROM int_player_shots_enriched
), results AS (
    SELECT table_name, 'not_null' AS check_name, column_name, failures FROM null_counts
    UNION ALL SELECT 'games', 'unique', 'game_id', count(game_id)
        FROM (SELECT game_id FROM games GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_games', 'unique', 'game_id', count(game_id)
        FROM (SELECT game_id FROM stg_games GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'int_games_enriched', 'unique', 'game_id', count(game_id)
        FROM (SELECT game_id FROM int_games_enriched GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'player_shot_charts', 'unique', 'id', count(id)
        FROM (SELECT id FROM player_shot_charts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'int_player_performance', 'unique_combination', 'game_id,player_id', count(*)
        FROM (SELECT game_id, player_id FROM int_player_performance GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'int_team_performance', 'unique_combination', 'game_id,team', count(*)
        FROM (SELECT game_id, team FROM int_team_performance GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'int_player_shots_enriched', 'accepted_values', 'shot_source', count(DISTINCT shot_source)
        FROM int_player_shots_enriched WHERE shot_source NOT IN ('shot_chart', 'box_score_ft')
)
SELECT *, if(failures > 0, 'warn', 'pass') AS status FROM results
