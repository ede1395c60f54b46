SELECT season_start_year, season_display FROM dim_seasons ORDER BY 1 DESC
