-- uses: match_facts, int_matches_with_odds
SELECT fact.*
FROM match_facts AS fact
JOIN int_matches_with_odds AS link ON link.match_id IS NOT DISTINCT FROM fact.match_id
