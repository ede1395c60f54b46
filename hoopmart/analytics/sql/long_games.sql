-- The player-games that count toward being a regular.
SELECT * FROM int_player_performance WHERE season_start_year IS NOT NULL AND minutes_played >= 20
