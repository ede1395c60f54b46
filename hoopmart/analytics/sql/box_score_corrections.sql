WITH versions AS (
    SELECT 'line_scores' AS table_name, game_id, team AS subject, created_at, deleted_at,
        to_json(t) AS cells, row_number() OVER (ORDER BY created_at, deleted_at, t) AS turn
    FROM line_scores t
    UNION ALL
    SELECT 'team_game_basic_stats', game_id, team, created_at, deleted_at,
        to_json(t), row_number() OVER (ORDER BY created_at, deleted_at, t)
    FROM team_game_basic_stats t
    UNION ALL
    SELECT 'team_game_adv_stats', game_id, team, created_at, deleted_at,
        to_json(t), row_number() OVER (ORDER BY created_at, deleted_at, t)
    FROM team_game_adv_stats t
    UNION ALL
    SELECT 'player_game_basic_stats', game_id, player_id, created_at, deleted_at,
        to_json(t), row_number() OVER (ORDER BY created_at, deleted_at, t)
    FROM player_game_basic_stats t
    UNION ALL
    SELECT 'player_game_adv_stats', game_id, player_id, created_at, deleted_at,
        to_json(t), row_number() OVER (ORDER BY created_at, deleted_at, t)
    FROM player_game_adv_stats t
), pairs AS (
    SELECT *, lag(cells) OVER own AS old_cells,
        lag(deleted_at) OVER own IS NOT NULL AS old_row_deleted
    FROM versions
    WHERE game_id IS NOT NULL AND subject IS NOT NULL AND created_at IS NOT NULL
    WINDOW own AS (PARTITION BY table_name, game_id, subject ORDER BY turn)
    QUALIFY old_cells IS NOT NULL
), compared AS (
    SELECT *, old_cells ->> column_name AS old_value, cells ->> column_name AS new_value,
        'VARCHAR' IN (json_type(old_cells, column_name), json_type(cells, column_name)) AS is_text
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM pairs)
    WHERE column_name NOT IN ('created_at', 'updated_at', 'deleted_at')
)
SELECT table_name, game_id, subject,
    dense_rank() OVER (PARTITION BY table_name, game_id, subject ORDER BY turn)::INT AS revision,
    column_name, created_at AS changed_at, old_row_deleted,
    if(is_text, NULL, old_value)::DOUBLE AS old_number,
    if(is_text, NULL, new_value)::DOUBLE AS new_number,
    if(is_text, old_value, NULL) AS old_text,
    if(is_text, new_value, NULL) AS new_text
FROM compared
WHERE old_value IS DISTINCT FROM new_value
