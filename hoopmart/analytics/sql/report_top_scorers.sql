WITH careers AS (
    SELECT p.player_name, count(*) AS games_played,
        round(avg(points)::DECIMAL(30, 9), 1)::DOUBLE AS ppg,
        round(avg(total_rebounds)::DECIMAL(30, 9), 1)::DOUBLE AS rpg,
        round(avg(assists)::DECIMAL(30, 9), 1)::DOUBLE AS apg,
        round(avg(100 * true_shooting_pct)::DECIMAL(30, 9), 1)::DOUBLE AS ts_pct
    FROM int_player_performance JOIN dim_players AS p USING (player_id)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY ppg DESC, player_name NULLS LAST))::INT AS place, *
FROM careers
WHERE games_played >= 50
QUALIFY place <= 20
