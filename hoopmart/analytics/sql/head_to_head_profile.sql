WITH scores AS (
    SELECT scope, team, opponent_team,
        unnest(['points', 'offense', 'pace', 'shooting', 'defense', 'ball_security']) AS measure,
        unnest([avg_pts, off_rtg, pace, efg_pct, 130 - def_rtg, 20 - tov_rate]) AS score,
        unnest([1.15, 1.1, 1.1, 1.15, 1.15, 1.15]) AS headroom
    FROM head_to_head_summary
)
SELECT own.* EXCLUDE (headroom), greatest(own.score, other.score) * own.headroom AS scale_max
FROM scores AS own
JOIN scores AS other ON own.scope = other.scope AND own.measure = other.measure
    AND own.team = other.opponent_team AND own.opponent_team = other.team
