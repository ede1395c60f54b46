WITH coded AS (
    SELECT g.* REPLACE (
        (SELECT min(team_abbr) FROM team_maps
            WHERE full_name = g.home_team AND g.season_start_year BETWEEN start_year AND end_year - 1
        ) AS home_team,
        (SELECT min(team_abbr) FROM team_maps
            WHERE full_name = g.visitor_team AND g.season_start_year BETWEEN start_year AND end_year - 1
        ) AS visitor_team)
    FROM stg_games AS g
)
SELECT game_id, game_date, season_start_year, is_playoff, arena, home_team, visitor_team,
    CASE winner_location WHEN 'HOME' THEN home_team WHEN 'AWAY' THEN visitor_team END AS winning_team,
    home_points, visitor_points, point_differential, total_points, is_overtime
FROM coded
