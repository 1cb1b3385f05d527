-- uses: sportsbook_closing_quotes
SELECT
    sportsbook_id,
    count(*) AS events,
    avg(overround) AS mean_overround,
    median(overround) AS median_overround,
    count(*) FILTER (rivals > 0) AS contested,
    coalesce(sum(unbeaten) FILTER (rivals > 0), 0)::BIGINT AS best_prices
FROM (
    SELECT
        *,
        count(*) OVER event - 1 AS rivals,
        (home_price = max(home_price) OVER event)::INTEGER
            + (away_price = max(away_price) OVER event)::INTEGER
            + (draw_price = max(draw_price) OVER event)::INTEGER AS unbeaten
    FROM sportsbook_closing_quotes
    WINDOW event AS (PARTITION BY odds_event_id)
)
GROUP BY sportsbook_id
