-- uses: fct_matches
SELECT * FROM (SELECT match_id, count() AS row_count FROM fct_matches GROUP BY ALL) WHERE row_count > 1
