-- uses: stg_odds_market_lines, stg_odds_events
SELECT
    odds_event_id,
    avg(odds_price) FILTER (participant_name = home_team_name) AS home_odds,
    avg(odds_price) FILTER (participant_name = away_team_name) AS away_odds,
    avg(odds_price) FILTER (participant_name = 'Draw') AS draw_odds
FROM stg_odds_market_lines
JOIN stg_odds_events USING (odds_event_id)
WHERE market_id = 1 AND odds_closed_at IS NOT NULL
GROUP BY odds_event_id
