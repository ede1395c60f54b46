SELECT season_start_year, season_display, total_games, home_wins, home_win_pct FROM season_figures ORDER BY 1
