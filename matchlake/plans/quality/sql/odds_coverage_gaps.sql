-- uses: match_vs_odds_strict, named_matches, odds_events_latest, stg_odds_market_lines
WITH known AS (
    SELECT name FROM (SELECT unnest([home_team_name, away_team_name]) AS name FROM odds_events_latest)
    WHERE name IS NOT NULL
),
moneylines AS (
    SELECT * FROM stg_odds_market_lines WHERE market_id = 1 AND price_id IS NOT NULL AND odds_event_id IS NOT NULL
)
SELECT
    match_id,
    competition,
    odds_event_id,
    CASE
        WHEN home_team_name IS NULL OR away_team_name IS NULL THEN 'NO_TEAM_NAME'
        WHEN home_link NOT IN (FROM known) OR away_link NOT IN (FROM known) THEN 'UNKNOWN_NAME'
        WHEN odds_event_id IS NULL THEN 'NO_EVENT'
        WHEN odds_event_id NOT IN (SELECT odds_event_id FROM moneylines) THEN 'NO_MONEYLINE'
        WHEN odds_event_id NOT IN (SELECT odds_event_id FROM moneylines WHERE odds_closed_at IS NOT NULL)
            THEN 'NOT_CLOSED'
        ELSE 'SIDE_MISSING'
    END AS reason
FROM match_vs_odds_strict
JOIN named_matches USING (match_id, competition)
WHERE NOT has_complete_odds
