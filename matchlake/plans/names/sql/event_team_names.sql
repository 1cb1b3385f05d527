-- uses: stg_odds_events
SELECT DISTINCT name
FROM (SELECT unnest([home_team_name, away_team_name]) AS name FROM stg_odds_events)
WHERE name IS NOT NULL
