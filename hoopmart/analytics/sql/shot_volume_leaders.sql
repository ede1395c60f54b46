SELECT season_start_year,
    (row_number() OVER (PARTITION BY season_start_year ORDER BY count(*) DESC, player_name NULLS LAST))::INT AS place,
    player_name, count(*) AS shots
FROM named_shots
WHERE player_key IS NOT NULL
GROUP BY season_start_year, player_name
HAVING shots >= 50
