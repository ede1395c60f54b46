SELECT season_start_year, season_display, ot_pct, clutch_pct, blowout_pct FROM season_figures ORDER BY 1
