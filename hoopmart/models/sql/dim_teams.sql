SELECT md5(team_abbr) AS team_key, team_abbr, full_name AS team_full_name FROM team_maps
