SELECT DISTINCT team FROM int_team_performance ORDER BY 1
