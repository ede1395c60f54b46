WITH totals AS (
    SELECT season_start_year, player_name, count(*) AS clutch_attempts, count(*) FILTER (is_made) AS clutch_makes,
        round(avg(100 * is_made::INT)::DECIMAL(30, 9), 1)::DOUBLE AS clutch_pct,
        round(avg(score_margin_at_shot)::DECIMAL(30, 9), 1)::DOUBLE AS avg_margin
    FROM named_shots
    WHERE is_clutch_shot AND player_key IS NOT NULL
    GROUP BY ALL
)
SELECT season_start_year,
    (row_number() OVER (
        PARTITION BY season_start_year ORDER BY clutch_makes DESC, player_name NULLS LAST))::INT AS place,
    * EXCLUDE (season_start_year)
FROM totals
WHERE clutch_attempts >= 15
QUALIFY place <= 30
