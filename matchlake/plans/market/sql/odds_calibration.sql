-- uses: forecasts
SELECT
    outcome,
    least(floor(round(10 * fair_prob, 9)), 9)::INTEGER AS band,
    count(*) AS forecasts,
    count(*) FILTER (came_true) AS happened,
    avg(fair_prob) AS mean_prob,
    happened / count(*) AS observed_rate
FROM forecasts
GROUP BY outcome, band
