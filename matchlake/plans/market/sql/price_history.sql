-- uses: quotes
SELECT
    price_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY price_id ORDER BY valid_from) AS valid_to,
    odds_price,
    previous_price
FROM (
    SELECT
        price_id,
        odds_updated_at AS valid_from,
        max(quotes.odds_price) AS odds_price,
        lag(max(quotes.odds_price)) OVER (PARTITION BY price_id ORDER BY odds_updated_at) AS previous_price
    FROM quotes
    WHERE price_id IS NOT NULL AND odds_updated_at IS NOT NULL AND quotes.odds_price <> 0
    GROUP BY price_id, odds_updated_at
)
WHERE odds_price IS DISTINCT FROM previous_price
