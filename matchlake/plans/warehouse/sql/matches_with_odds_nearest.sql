-- uses: named_matches, odds_events_latest
SELECT DISTINCT ON (match_id)
    match_id,
    competition,
    match_at_utc,
    odds_event_id,
    event_at_utc AS odds_event_at_utc,
    count(odds_event_id) OVER (PARTITION BY match_id) AS candidates
FROM named_matches
LEFT JOIN odds_events_latest AS event
    ON event.home_team_name = home_link
    AND event.away_team_name = away_link
    AND event_at_utc BETWEEN match_at_utc - INTERVAL 24 HOURS AND match_at_utc + INTERVAL 24 HOURS
WHERE match_id IS NOT NULL
ORDER BY abs(epoch_us(event_at_utc) - epoch_us(match_at_utc)), odds_event_id
