-- uses: priced_matches, stg_matches
SELECT
    competition,
    (row_number() OVER (PARTITION BY competition ORDER BY round(fair[actual_result], 9), match_id))::INTEGER
        AS upset_rank,
    match_id,
    COLUMNS('_team_name$|_score$'),
    fair[actual_result] AS winner_prob
FROM priced_matches
JOIN stg_matches USING (match_id, competition)
WHERE actual_result <> 'DRAW' AND NOT market_correct
QUALIFY upset_rank <= 10
