-- uses: stg_odds_market_lines, odds_events_latest
SELECT *, ['LOST', 'PUSH', 'WON'][2 + sign(margin)] AS settlement
FROM (
    SELECT
        price_id,
        odds_event_id,
        market_id,
        sportsbook_id,
        participant_name,
        odds_price,
        TRY_CAST(line_value AS DOUBLE) AS line,
        CASE
            WHEN market_id = 2 AND participant_name = home_team_name THEN home_goals + line - away_goals
            WHEN market_id = 2 AND participant_name = away_team_name THEN away_goals + line - home_goals
            WHEN market_id = 3 AND participant_name = 'Over' THEN home_goals - line + away_goals
            WHEN market_id = 3 AND participant_name = 'Under' THEN line - home_goals - away_goals
        END AS margin
    FROM stg_odds_market_lines
    JOIN odds_events_latest USING (odds_event_id)
    WHERE price_id IS NOT NULL AND odds_closed_at IS NOT NULL AND match_status = 'FINAL'
        AND regexp_full_match(line_value, '[+-]?\d*\.?\d+')
)
WHERE margin IS NOT NULL AND 2 * line = floor(2 * line)
