SELECT * FROM (
    SELECT 'stg_line_scores', 'view', count(*) FROM stg_line_scores
    UNION ALL SELECT 'stg_games', 'view', count(*) FROM stg_games
    UNION ALL SELECT 'stg_player_game_basic_stats', 'view', count(*) FROM stg_player_game_basic_stats
    UNION ALL SELECT 'stg_player_game_adv_stats', 'view', count(*) FROM stg_player_game_adv_stats
    UNION ALL SELECT 'stg_season_thresholds', 'table', count(*) FROM stg_season_thresholds
    UNION ALL SELECT 'stg_player_season_tiers', 'table', count(*) FROM stg_player_season_tiers
    UNION ALL SELECT 'stg_player_season_flags', 'table', count(*) FROM stg_player_season_flags
    UNION ALL SELECT 'stg_team_game_basic_stats', 'view', count(*) FROM stg_team_game_basic_stats
    UNION ALL SELECT 'stg_team_season_thresholds', 'table', count(*) FROM stg_team_season_thresholds
    UNION ALL SELECT 'stg_team_game_adv_stats', 'table', count(*) FROM stg_team_game_adv_stats
    UNION ALL SELECT 'stg_player_shot_charts', 'view', count(*) FROM stg_player_shot_charts
) AS sizes(model_name, kind, row_count)
