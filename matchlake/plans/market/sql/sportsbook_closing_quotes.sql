-- uses: stg_odds_market_lines, odds_events_latest
WITH sides AS (
    SELECT
        *,
        CASE
            WHEN participant_type = 'TYPE_TEAM' AND participant_name = home_team_name THEN 'home'
            WHEN participant_type = 'TYPE_TEAM' AND participant_name = away_team_name THEN 'away'
            WHEN participant_type = 'TYPE_RESULT' AND participant_name = 'Draw' THEN 'draw'
        END AS side
    FROM stg_odds_market_lines
    JOIN odds_events_latest USING (odds_event_id)
    WHERE market_id = 1 AND is_main_line AND odds_price <> 0
        AND price_id IS NOT NULL AND sportsbook_id IS NOT NULL AND odds_closed_at IS NOT NULL
)
SELECT
    odds_event_id,
    sportsbook_id,
    last(odds_price ORDER BY price_id) FILTER (side = 'home') AS home_price,
    last(odds_price ORDER BY price_id) FILTER (side = 'away') AS away_price,
    last(odds_price ORDER BY price_id) FILTER (side = 'draw') AS draw_price,
    if(home_price < 0, -home_price::DOUBLE, 100) / (abs(home_price::DOUBLE) + 100) AS home_implied_prob,
    if(away_price < 0, -away_price::DOUBLE, 100) / (abs(away_price::DOUBLE) + 100) AS away_implied_prob,
    if(draw_price < 0, -draw_price::DOUBLE, 100) / (abs(draw_price::DOUBLE) + 100) AS draw_implied_prob,
    home_implied_prob + away_implied_prob + draw_implied_prob AS overround
FROM sides
GROUP BY odds_event_id, sportsbook_id
HAVING count(DISTINCT side) = 3
