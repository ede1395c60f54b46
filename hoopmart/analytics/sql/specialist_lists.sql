SELECT season_start_year, flag[:-5] AS speciality, player_name, team, games, ppg, bpm, flag_pct,
    count(*) OVER (PARTITION BY season_start_year, flag) AS list_size
FROM specialist_rates UNPIVOT (flag_pct FOR flag IN (versatile_pct, defensive_specialist_pct, three_and_d_pct))
WHERE flag_pct >= 25
