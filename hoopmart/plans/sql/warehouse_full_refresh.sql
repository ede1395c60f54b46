SELECT * FROM (
    SELECT 'int_team_performance', 'intermediate', count(*), min(game_date), max(game_date)
        FROM int_team_performance
    UNION ALL SELECT 'int_player_performance', 'intermediate', count(*), min(game_date), max(game_date)
        FROM int_player_performance
    UNION ALL SELECT 'int_games_enriched', 'intermediate', count(*), min(game_date), max(game_date)
        FROM int_games_enriched
    UNION ALL SELECT 'int_player_shots_enriched', 'intermediate', count(*), min(game_date), max(game_date)
        FROM int_player_shots_enriched
    UNION ALL SELECT 'dim_teams', 'dimension', count(*), NULL, NULL
        FROM dim_teams
    UNION ALL SELECT 'dim_players', 'dimension', count(*), NULL, NULL
        FROM dim_players
    UNION ALL SELECT 'dim_seasons', 'dimension', count(*), NULL, NULL
        FROM dim_seasons
    UNION ALL SELECT 'dim_dates', 'dimension', count(*), NULL, NULL
        FROM dim_dates
    UNION ALL SELECT 'dim_arenas', 'dimension', count(*), NULL, NULL
        FROM dim_arenas
    UNION ALL SELECT 'dim_shot_zones', 'dimension', count(*), NULL, NULL
        FROM dim_shot_zones
    UNION ALL SELECT 'dim_player_game_archetypes', 'dimension', count(*), NULL, NULL
        FROM dim_player_game_archetypes
    UNION ALL SELECT 'fct_game_results', 'fact', count(*), min(game_date), max(game_date)
        FROM fct_game_results
    UNION ALL SELECT 'fct_team_game_stats', 'fact', count(*), min(game_date), max(game_date)
        FROM fct_team_game_stats
    UNION ALL SELECT 'fct_player_game_stats', 'fact', count(*), min(game_date), max(game_date)
        FROM fct_player_game_stats
    UNION ALL SELECT 'fct_quarter_scoring', 'fact', count(*), min(game_date), max(game_date)
        FROM fct_quarter_scoring
    UNION ALL SELECT 'fct_player_shots', 'fact', count(*), min(game_date), max(game_date)
        FROM fct_player_shots
    UNION ALL SELECT 'fct_player_game_shooting', 'fact', count(*), min(game_date), max(game_date)
        FROM fct_player_game_shooting
) AS sizes(table_name, layer, row_count, first_game_date, last_game_date)
