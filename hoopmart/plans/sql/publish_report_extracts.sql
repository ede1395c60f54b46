SELECT * FROM (
    SELECT 'report_games', count(*), 13 FROM report_games
    UNION ALL SELECT 'report_season_summary', count(*), 7 FROM report_season_summary
    UNION ALL SELECT 'report_competitiveness', count(*), 2 FROM report_competitiveness
    UNION ALL SELECT 'report_home_advantage', count(*), 5 FROM report_home_advantage
    UNION ALL SELECT 'report_pace_and_scoring', count(*), 7 FROM report_pace_and_scoring
    UNION ALL SELECT 'report_game_drama', count(*), 5 FROM report_game_drama
    UNION ALL SELECT 'report_team_ratings', count(*), 9 FROM report_team_ratings
    UNION ALL SELECT 'report_play_styles', count(*), 4 FROM report_play_styles
    UNION ALL SELECT 'report_top_scorers', count(*), 7 FROM report_top_scorers
    UNION ALL SELECT 'report_player_impact', count(*), 13 FROM report_player_impact
    UNION ALL SELECT 'report_usage_efficiency', count(*), 6 FROM report_usage_efficiency
) AS sizes(report_name, row_count, column_count)
