-- uses: stg_matches
SELECT *, ['AWAY_WIN', 'DRAW', 'HOME_WIN'][2 + sign(home_score::BIGINT - away_score)] AS actual_result
FROM stg_matches
WHERE match_status = 'FINISHED' AND COLUMNS('^match_(id|at_utc)$|_team_id$|_score$') IS NOT NULL
