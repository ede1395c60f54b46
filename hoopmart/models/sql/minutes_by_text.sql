-- What each spelling of the time played means. Texts that are absent here mean 0 minutes.
SELECT mp,
    if(mp LIKE '%:%', try_cast(split_part(mp, ':', 1) AS DOUBLE), NULL) AS clock_minutes,
    coalesce(clock_minutes + try_cast(split_part(mp, ':', 2) AS DOUBLE) / 60, try_cast(mp AS DOUBLE)) AS read,
    if(read < 99999999.995, read, 0) AS minutes,
    if(read < 99999999.995, coalesce(try_cast(mp AS DECIMAL(10, 2)), try_cast(read AS DECIMAL(10, 2))), NULL)
        AS minutes_in_hundredths
FROM (SELECT mp FROM player_game_basic_stats UNION SELECT mp FROM player_game_adv_stats)
WHERE regexp_full_match(mp, '\d+:\d+|\d+\.?\d*|\.\d+')
