-- uses: event_team_names, stg_teams
-- DuckDB compares bytes, so each wide character of a pair stands in as a capital letter.
WITH pairs AS (
    SELECT
        name,
        team_name,
        lower(name) AS a,
        lower(team_name) AS b,
        array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM (FROM event_team_names EXCEPT SELECT odds_api_name FROM map_teams),
        (SELECT DISTINCT team_name FROM stg_teams WHERE team_name IS NOT NULL)
)
SELECT DISTINCT ON (name)
    name AS odds_api_name,
    team_name AS proposed_football_api_name,
    if(trim(a, ' ') = trim(b, ' '), 100, if(a IN b OR b IN a, 95, round(round(100 * similarity, 6))))::INTEGER
        AS confidence
FROM (
    SELECT *, jaro_winkler_similarity(translate(a, wide, narrow), translate(b, wide, narrow)) AS similarity FROM pairs
)
ORDER BY confidence DESC, round(similarity, 9) DESC, team_name
