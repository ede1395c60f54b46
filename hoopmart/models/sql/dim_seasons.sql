SELECT DISTINCT md5(season_start_year::TEXT) AS season_key, season_start_year,
    printf('%d-%02d', season_start_year, (season_start_year + 1) % 100) AS season_display
FROM conformed_games
