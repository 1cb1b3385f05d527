-- uses: stg_odds_market_lines, price_history
SELECT
    odds_event_id,
    participant_name,
    count(*) AS prices,
    sum(len(chances) - 1)::BIGINT AS changes,
    avg(chances[1]) AS opening_prob,
    avg(chances[-1]) AS closing_prob,
    count(*) FILTER (chances[-1] > chances[1]) AS shortened,
    count(*) FILTER (chances[-1] < chances[1]) AS drifted
FROM (
    SELECT
        odds_event_id,
        participant_name,
        list(if(price < 0, -price, 100) / (abs(price) + 100) ORDER BY valid_from) AS chances
    FROM stg_odds_market_lines
    JOIN (SELECT price_id, valid_from, odds_price::DOUBLE AS price FROM price_history) USING (price_id)
    WHERE market_id = 1 AND is_main_line AND valid_from <= odds_closed_at
        AND odds_event_id IS NOT NULL AND participant_name IS NOT NULL
    GROUP BY odds_event_id, participant_name, price_id
)
GROUP BY odds_event_id, participant_name
