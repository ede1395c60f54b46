WITH leaders AS (
    SELECT *,
        (row_number() OVER (
            PARTITION BY season_start_year, ranked_by ORDER BY merit DESC, player_name NULLS LAST, team))::INT AS place
    FROM (SELECT *, unnest(['ppg', 'bpm']) AS ranked_by, unnest([ppg, bpm]) AS merit FROM player_leaderboard)
    WHERE merit IS NOT NULL
    QUALIFY place <= 15
)
SELECT season_start_year, ranked_by, place, player_name, team, statistic, stat_value,
    min(stat_value) OVER list AS range_min, max(stat_value) OVER list AS range_max
FROM leaders UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (ppg, apg, rpg, avg_usage, ts_pct, bpm, net_rtg))
WINDOW list AS (PARTITION BY season_start_year, ranked_by, statistic)
