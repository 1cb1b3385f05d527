-- uses: stg_matches
SELECT
    match_id,
    competition,
    match_at_utc,
    match_status,
    try_strptime(batch_id, '%Y%m%d_%H%M%S') AS last_polled_at,
    date_diff('day', match_at_utc::DATE, (
        SELECT max(try_strptime(batch_id, '%Y%m%d_%H%M%S'))::DATE FROM stg_matches
    ))::INTEGER AS days_since_kickoff
FROM stg_matches
WHERE match_id IS NOT NULL AND days_since_kickoff > 1
    AND (match_status IN ('POSTPONED', 'CANCELLED', 'AWARDED')) IS NOT TRUE
    AND (match_status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL) IS NOT TRUE
