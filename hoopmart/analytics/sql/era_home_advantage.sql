SELECT season_start_year, season_display, home_win_pct FROM season_figures ORDER BY 1
