WITH appearances AS (
    SELECT player_id, game_date, game_id, team, bool_or(did_play) AS played
    FROM stg_player_game_basic_stats JOIN conformed_games USING (game_id)
    WHERE team = home_team OR team = visitor_team
    GROUP BY ALL
), marked AS (
    SELECT *, team IS DISTINCT FROM lag(team) OVER career AS moved FROM appearances
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id, team)
), stints AS (
    SELECT player_id, stint_number, team, min(game_date) AS valid_from, max(game_date) AS last_game,
        count(*) AS games_listed, count(*) FILTER (played) AS games_played
    FROM (
        SELECT *, (count(*) FILTER (moved) OVER career)::INT AS stint_number FROM marked
        WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id, team)
    )
    GROUP BY ALL
)
SELECT player_id, stint_number, team, lag(team) OVER career AS previous_team,
    valid_from, lead(valid_from) OVER career AS valid_to, last_game, games_listed, games_played
FROM stints
WINDOW career AS (PARTITION BY player_id ORDER BY stint_number)
