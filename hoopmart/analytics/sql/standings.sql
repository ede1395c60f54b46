SELECT season_start_year,
    (row_number() OVER (PARTITION BY season_start_year ORDER BY win_pct DESC, team))::INT AS place,
    team, games, wins, losses, win_pct, net_rtg
FROM team_four_factors
QUALIFY place <= 8
