-- uses: stg_odds_market_lines, price_history
SELECT
    price_id,
    odds_event_id,
    event_at_utc,
    sportsbook_id,
    participant_name,
    arg_max(period.odds_price, valid_from) FILTER (valid_from <= event_at_utc - INTERVAL 24 HOURS) AS price_24h,
    arg_max(period.odds_price, valid_from) FILTER (valid_from <= event_at_utc - INTERVAL 6 HOURS) AS price_6h,
    arg_max(period.odds_price, valid_from) FILTER (valid_from <= event_at_utc - INTERVAL 1 HOUR) AS price_1h,
    arg_max(period.odds_price, valid_from) FILTER (valid_from <= event_at_utc) AS price_0h
FROM stg_odds_market_lines
LEFT JOIN price_history AS period USING (price_id)
WHERE market_id = 1 AND is_main_line AND price_id IS NOT NULL AND event_at_utc IS NOT NULL
GROUP BY price_id, odds_event_id, event_at_utc, sportsbook_id, participant_name
