SELECT season_start_year, factor,
    (row_number() OVER (
        PARTITION BY season_start_year, factor
        ORDER BY if(factor = 'tov_rate', 1, -1) * factor_value, team))::INT AS place,
    team, factor_value
FROM team_four_factors UNPIVOT (factor_value FOR factor IN (efg_pct, tov_rate, orb_rate, ft_rate))
QUALIFY place <= 10
