-- uses: forecasts
WITH points AS (
    SELECT
        outcome,
        floor(round(100 * fair_prob, 9))::INTEGER AS market_percent,
        count(*) AS forecasts,
        count(*) FILTER (came_true) AS happened
    FROM forecasts
    GROUP BY outcome, market_percent
),
spans AS (
    SELECT
        outcome,
        low.market_percent AS low_percent,
        high.market_percent AS high_percent,
        sum(high.happened) OVER span / sum(high.forecasts) OVER span AS rate
    FROM points AS low
    JOIN points AS high USING (outcome)
    WHERE low.market_percent <= high.market_percent
    WINDOW span AS (PARTITION BY outcome, low.market_percent ORDER BY high.market_percent)
)
SELECT outcome, market_percent, forecasts, happened, min(rate) AS calibrated_prob
FROM (
    SELECT points.*, high_percent, max(rate) AS rate
    FROM points
    JOIN spans USING (outcome)
    WHERE market_percent BETWEEN low_percent AND high_percent
    GROUP BY ALL
)
GROUP BY ALL
