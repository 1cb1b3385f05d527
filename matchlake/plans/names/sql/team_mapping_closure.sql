WITH RECURSIVE walks (origin, name, left_behind) AS (
    SELECT football_api_name, football_api_name, []::VARCHAR[] FROM map_teams
    UNION ALL
    SELECT origin, odds_api_name, list_append(left_behind, name)
    FROM walks
    JOIN map_teams ON football_api_name = name
    WHERE odds_api_name <> name AND NOT list_contains(left_behind, name)
)
SELECT DISTINCT ON (origin)
    origin AS football_api_name,
    if(list_contains(left_behind, name), NULL, name) AS resolved_name,
    if(list_contains(left_behind, name), NULL, len(left_behind)) AS hops,
    list_contains(left_behind, name) AS loops
FROM walks
ORDER BY len(left_behind) DESC
