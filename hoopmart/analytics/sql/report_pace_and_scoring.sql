SELECT season_start_year, season_display, count(*) AS games,
    round(avg(matchup_pace)::DECIMAL(30, 9), 1)::DOUBLE AS avg_pace,
    round(avg(total_points)::DECIMAL(30, 9), 1)::DOUBLE AS avg_total_points,
    round(avg(50 * (home_effective_fg_pct + visitor_effective_fg_pct))::DECIMAL(30, 9), 1)::DOUBLE AS avg_efg_pct,
    round(avg(point_differential)::DECIMAL(30, 9), 1)::DOUBLE AS avg_margin
FROM int_games_enriched JOIN dim_seasons USING (season_start_year)
GROUP BY ALL
ORDER BY 1
