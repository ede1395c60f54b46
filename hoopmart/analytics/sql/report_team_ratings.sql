SELECT team, games, wins, win_pct, off_rtg AS avg_off_rating, def_rtg AS avg_def_rating,
    net_rtg AS avg_net_rating, pace AS avg_pace, efg_pct AS avg_efg_pct
FROM team_four_factors
QUALIFY season_start_year = max(season_start_year) OVER ()
ORDER BY net_rtg DESC NULLS LAST, team
