-- uses: named_matches, matches_with_odds_nearest, odds_events_latest
SELECT DISTINCT ON (match_id)
    match_id,
    competition,
    match_at_utc,
    fixture.home_team_name,
    fixture.away_team_name,
    odds_event_id,
    event_at_utc AS odds_event_at_utc
FROM named_matches AS fixture
JOIN odds_events_latest AS event ON event.home_team_name = away_link AND event.away_team_name = home_link
WHERE match_id IN (SELECT match_id FROM matches_with_odds_nearest WHERE candidates = 0)
    AND event_at_utc BETWEEN match_at_utc - INTERVAL 24 HOURS AND match_at_utc + INTERVAL 24 HOURS
ORDER BY abs(epoch_us(event_at_utc) - epoch_us(match_at_utc)), odds_event_id
