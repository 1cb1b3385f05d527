-- uses: match_vs_odds_strict, forecasts
SELECT
    competition,
    count(*) AS matches,
    count(*) FILTER (has_complete_odds) AS priced,
    count(*) FILTER (market_correct) AS hits,
    hits / nullif(priced, 0) AS hit_rate,
    avg(squared_error) AS brier,
    avg(surprise) AS log_loss
FROM match_vs_odds_strict
LEFT JOIN (
    SELECT
        match_id,
        sum((fair_prob - came_true::INTEGER) ** 2) AS squared_error,
        -ln(sum(fair_prob) FILTER (came_true)) AS surprise
    FROM forecasts
    GROUP BY match_id
) USING (match_id)
GROUP BY competition
