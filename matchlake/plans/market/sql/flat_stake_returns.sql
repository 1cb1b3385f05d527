-- uses: match_vs_odds_strict, sportsbook_closing_quotes
WITH placed AS (
    SELECT
        *,
        unnest(['HOME', 'AWAY', 'DRAW', 'FAVOURITE']) AS strategy,
        unnest(['HOME_WIN', 'AWAY_WIN', 'DRAW', CASE
            WHEN home_price < least(away_price, draw_price) THEN 'HOME_WIN'
            WHEN away_price < least(home_price, draw_price) THEN 'AWAY_WIN'
            ELSE 'DRAW'
        END]) = actual_result AS won,
        MAP {'HOME_WIN': home_price, 'AWAY_WIN': away_price, 'DRAW': draw_price}[actual_result] AS price
    FROM match_vs_odds_strict
    JOIN sportsbook_closing_quotes USING (odds_event_id)
)
SELECT
    sportsbook_id,
    strategy,
    count(*) AS bets,
    count(*) FILTER (won) AS wins,
    sum(won::INTEGER * if(price > 0, 1 + price / 100, 1 - 100 / price)) AS returned,
    returned / bets AS return_rate
FROM placed
GROUP BY sportsbook_id, strategy
