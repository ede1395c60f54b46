WITH chosen AS (
    SELECT season_start_year, player_name FROM player_leaderboard
    QUALIFY row_number() OVER (
        PARTITION BY season_start_year ORDER BY bpm DESC NULLS LAST, player_name NULLS LAST, team) <= 3
), scaled AS (
    SELECT season_start_year, player_name, team, statistic, stat_value,
        max(stat_value) OVER (PARTITION BY season_start_year, statistic) * 1.15 AS scale_max, games, bpm, net_rtg
    FROM player_leaderboard
        UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (ppg, apg, rpg, spg, bpg, avg_usage, ts_pct))
)
SELECT * FROM scaled SEMI JOIN chosen USING (season_start_year, player_name)
