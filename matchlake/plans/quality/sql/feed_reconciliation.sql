-- uses: stg_matches, matches_with_odds_nearest, odds_events_latest
SELECT
    match_id,
    odds_event_id,
    CASE
        WHEN odds_event_id IS NULL THEN 'MATCH_ONLY'
        WHEN match_id IS NULL THEN 'EVENT_ONLY'
        WHEN stg_matches.match_status = 'FINISHED' AND odds_events_latest.match_status = 'FINAL'
            AND (home_score IS DISTINCT FROM home_goals OR away_score IS DISTINCT FROM away_goals) THEN 'SCORE_DIFFERS'
        WHEN match_at_utc <> event_at_utc THEN 'TIME_DIFFERS'
    END AS finding,
    match_at_utc, event_at_utc, home_score, away_score, home_goals, away_goals
FROM stg_matches
JOIN (SELECT match_id, odds_event_id FROM matches_with_odds_nearest) USING (match_id)
FULL JOIN odds_events_latest USING (odds_event_id)
WHERE finding IS NOT NULL
