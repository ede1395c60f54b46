WITH by_game AS (
    SELECT 'games' AS table_name, * EXCLUDE (game_date) FROM games
    UNION ALL BY NAME SELECT 'line_scores' AS table_name, * FROM line_scores
    UNION ALL BY NAME SELECT 'team_game_basic_stats' AS table_name, * FROM team_game_basic_stats
    UNION ALL BY NAME SELECT 'team_game_adv_stats' AS table_name, * FROM team_game_adv_stats
    UNION ALL BY NAME SELECT 'player_game_basic_stats' AS table_name, * FROM player_game_basic_stats
    UNION ALL BY NAME SELECT 'player_game_adv_stats' AS table_name, * FROM player_game_adv_stats
), dated AS (
    SELECT table_name, game_date, greatest(created_at, updated_at, deleted_at) AS changed_at
    FROM by_game JOIN (SELECT game_id, game_date FROM games) USING (game_id)
    UNION ALL
    SELECT 'player_shot_charts', game_date, greatest(created_at, updated_at, deleted_at)
    FROM player_shot_charts JOIN dates_by_text USING (date_text)
), arrived AS (
    SELECT game_date AS played_on, timezone('UTC', created_at)::DATE AS arrived_on
    FROM games SEMI JOIN conformed_games USING (game_id)
), lagged AS (
    SELECT table_name, greatest(0, (
        SELECT max(played_on) FROM arrived WHERE arrived_on IS NULL OR arrived_on < changed_on
    ) - game_date) AS lag_days
    FROM (SELECT *, timezone('UTC', changed_at)::DATE AS changed_on FROM dated)
    WHERE game_date IS NOT NULL AND changed_at IS NOT NULL
)
SELECT table_name, count(*) AS dated_rows, count(*) FILTER (lag_days > 30) AS late_rows,
    max(lag_days) AS longest_lag_days,
    round(avg(if(lag_days > 30, 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS late_pct
FROM lagged
GROUP BY ALL
