-- What each spelling of a shot's date means. Texts that are absent here name no date.
SELECT DISTINCT date_text, try_strptime(trim(date_text), '%b %d,%Y')::DATE AS game_date
FROM player_shot_charts
WHERE regexp_full_match(date_text, ' *[A-Za-z]{3} \d\d?,\d{4} *') AND date_text NOT LIKE '%,0000%'
