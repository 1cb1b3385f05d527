-- uses: named_matches, odds_events_latest
WITH ballots (odds_api_name, voted_name, match_id) AS (
    SELECT event.home_team_name, fixture.home_team_name, match_id
    FROM odds_events_latest AS event
    JOIN named_matches AS fixture ON match_at_utc = event_at_utc AND away_link = event.away_team_name
    UNION
    SELECT event.away_team_name, fixture.away_team_name, match_id
    FROM odds_events_latest AS event
    JOIN named_matches AS fixture ON match_at_utc = event_at_utc AND home_link = event.home_team_name
)
SELECT DISTINCT ON (odds_api_name)
    odds_api_name,
    voted_name AS proposed_football_api_name,
    count(*) AS votes,
    (sum(count(*)) OVER (PARTITION BY odds_api_name))::BIGINT AS total_votes
FROM ballots
ANTI JOIN map_teams USING (odds_api_name)
WHERE odds_api_name IS NOT NULL AND voted_name IS NOT NULL AND match_id IS NOT NULL
GROUP BY odds_api_name, voted_name
ORDER BY votes DESC, voted_name
