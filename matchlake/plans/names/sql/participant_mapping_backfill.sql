-- uses: diag_missing_participant_mappings, stg_odds_market_lines, stg_odds_events, closing_moneyline
WITH renamed AS (
    SELECT *, coalesce(proposed_match, participant_name) AS name
    FROM stg_odds_market_lines
    LEFT JOIN diag_missing_participant_mappings ON unmatched_name = participant_name_raw AND confidence >= 90
    WHERE market_id = 1 AND odds_closed_at IS NOT NULL
),
rebuilt AS (
    SELECT
        odds_event_id,
        avg(odds_price) FILTER (name = home_team_name) AS home_odds,
        avg(odds_price) FILTER (name = away_team_name) AS away_odds,
        avg(odds_price) FILTER (name = 'Draw') AS draw_odds
    FROM renamed
    JOIN stg_odds_events USING (odds_event_id)
    GROUP BY odds_event_id
)
SELECT
    *,
    old_home_odds + old_away_odds + old_draw_odds IS NULL AND home_odds + away_odds + draw_odds IS NOT NULL
        AS became_complete
FROM closing_moneyline AS earlier (odds_event_id, old_home_odds, old_away_odds, old_draw_odds)
JOIN rebuilt USING (odds_event_id)
WHERE [old_home_odds, old_away_odds, old_draw_odds] IS DISTINCT FROM [home_odds, away_odds, draw_odds]
