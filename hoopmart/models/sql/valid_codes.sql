-- The team codes that are valid in each season that has games.
SELECT DISTINCT season_start_year, team_abbr AS team
FROM (SELECT DISTINCT season_start_year FROM stg_games)
JOIN team_maps ON season_start_year BETWEEN start_year AND end_year - 1
