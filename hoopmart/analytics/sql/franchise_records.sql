SELECT coalesce(team_abbr, team) AS franchise, string_agg(DISTINCT team, ',' ORDER BY team) AS team_codes,
    count(DISTINCT season_start_year) AS seasons, count(*) AS games,
    count(*) FILTER (points_for > points_against) AS wins,
    round(avg(if(points_for > points_against, 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS win_pct,
    min(game_date) AS first_game, max(game_date) AS last_game
FROM game_sides LEFT JOIN team_abbreviation_mappings ON source_abbr = team
GROUP BY ALL
