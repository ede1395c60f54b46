SELECT season_start_year, period,
    round(avg(points_scored)::DECIMAL(30, 9), 1)::DOUBLE AS avg_pts,
    round(avg(abs(period_point_differential))::DECIMAL(30, 9), 1)::DOUBLE AS avg_abs_diff,
    round(stddev_samp(points_scored)::DECIMAL(30, 9), 1)::DOUBLE AS scoring_volatility
FROM fct_quarter_scoring JOIN dim_seasons USING (season_key)
WHERE period LIKE 'Q_'
GROUP BY ALL
