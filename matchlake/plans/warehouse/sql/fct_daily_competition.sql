-- uses: fct_matches
SELECT match_date_pl, competition, count() AS matches_count, avg(goals) AS avg_goals
FROM (SELECT *, home_score::BIGINT + away_score AS goals FROM fct_matches)
GROUP BY ALL
