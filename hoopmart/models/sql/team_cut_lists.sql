-- Each season's five cut points of ten team metrics.
SELECT season_start_year, quantile_cont(COLUMNS(* EXCLUDE (season_start_year)), [0.1, 0.25, 0.5, 0.75, 0.9])
FROM (
    SELECT season_start_year, offensive_rating AS ortg, defensive_rating AS drtg,
        three_point_attempt_rate AS tpar, assist_pct AS ast, offensive_rebound_pct AS orb,
        defensive_rebound_pct AS drb, turnover_pct AS tov, steal_pct + block_pct AS sb,
        true_shooting_pct AS ts, free_throw_rate AS ftr
    FROM team_rates_filled JOIN stg_games USING (game_id)
)
GROUP BY season_start_year
