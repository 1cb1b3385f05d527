-- uses: event_team_names, stg_odds_market_lines
-- DuckDB compares bytes, so each wide character of a pair stands in as a capital letter.
WITH unmatched (unmatched_name) AS (
    SELECT participant_name_raw FROM stg_odds_market_lines
    WHERE participant_type = 'TYPE_TEAM' AND participant_name_raw <> ''
    EXCEPT FROM event_team_names
    EXCEPT SELECT participant_name_raw FROM map_participants
),
pairs AS (
    SELECT
        *,
        lower(unmatched_name) AS a,
        lower(name) AS b,
        array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM unmatched, event_team_names
)
SELECT DISTINCT ON (unmatched_name)
    unmatched_name,
    name AS proposed_match,
    round(round(100 * similarity, 6))::INTEGER AS confidence
FROM (
    SELECT *, jaro_winkler_similarity(translate(a, wide, narrow), translate(b, wide, narrow)) AS similarity FROM pairs
)
ORDER BY round(similarity, 9) DESC, name
