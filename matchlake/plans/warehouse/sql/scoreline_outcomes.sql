-- uses: match_facts
SELECT
    home_score,
    away_score,
    count(*) AS matches,
    result,
    coalesce([0, 1, 3][2 + sign(home_score::BIGINT - away_score)], 0) AS home_points,
    coalesce([3, 1, 0][2 + sign(home_score::BIGINT - away_score)], 0) AS away_points
FROM match_facts
GROUP BY home_score, away_score, result
