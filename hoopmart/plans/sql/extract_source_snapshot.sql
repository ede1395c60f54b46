WITH audit_columns AS (
    SELECT 'games' AS table_name, to_json(t) AS content, created_at, updated_at, deleted_at
        FROM games AS t
    UNION ALL SELECT 'line_scores', to_json(t), created_at, updated_at, deleted_at
        FROM line_scores AS t
    UNION ALL SELECT 'team_game_basic_stats', to_json(t), created_at, updated_at, deleted_at
        FROM team_game_basic_stats AS t
    UNION ALL SELECT 'team_game_adv_stats', to_json(t), created_at, updated_at, deleted_at
        FROM team_game_adv_stats AS t
    UNION ALL SELECT 'player_game_basic_stats', to_json(t), created_at, updated_at, deleted_at
        FROM player_game_basic_stats AS t
    UNION ALL SELECT 'player_game_adv_stats', to_json(t), created_at, updated_at, deleted_at
        FROM player_game_adv_stats AS t
    UNION ALL SELECT 'player_shot_charts', to_json(t), created_at, updated_at, deleted_at
        FROM player_shot_charts AS t
)
SELECT table_name, count(content) AS row_count, count(deleted_at) AS deleted_rows,
    count(DISTINCT content) AS distinct_rows, min(created_at) AS first_created_at, max(updated_at) AS last_updated_at
FROM unnest([
    'games', 'line_scores', 'team_game_basic_stats', 'team_game_adv_stats',
    'player_game_basic_stats', 'player_game_adv_stats', 'player_shot_charts']) AS names(table_name)
LEFT JOIN audit_columns USING (table_name)
GROUP BY ALL
