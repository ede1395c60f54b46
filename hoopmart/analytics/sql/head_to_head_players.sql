WITH scorers AS (
    SELECT least(team, opponent_team) AS team_a, greatest(team, opponent_team) AS team_b, player_name, team,
        count(*) AS games,
        round(avg(p.points)::DECIMAL(30, 9), 1)::DOUBLE AS ppg,
        round(avg(assists)::DECIMAL(30, 9), 1)::DOUBLE AS apg,
        round(avg(total_rebounds)::DECIMAL(30, 9), 1)::DOUBLE AS rpg,
        round(avg(box_plus_minus)::DECIMAL(30, 9), 2)::DOUBLE AS bpm
    FROM int_player_performance AS p JOIN int_team_performance USING (game_id, team)
    WHERE minutes_played >= 15 AND team <> opponent_team
    GROUP BY ALL
)
SELECT team_a, team_b,
    (row_number() OVER (PARTITION BY team_a, team_b ORDER BY ppg DESC, player_name NULLS LAST, team))::INT AS place,
    * EXCLUDE (team_a, team_b)
FROM scorers
WHERE games >= 2
QUALIFY place <= 15
