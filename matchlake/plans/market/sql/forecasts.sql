-- uses: priced_matches
SELECT *, outcome = actual_result AS came_true
FROM (SELECT *, unnest(map_keys(fair)) AS outcome, unnest(map_values(fair)) AS fair_prob FROM priced_matches)
