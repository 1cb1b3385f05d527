-- uses: team_versions
WITH RECURSIVE mentions (tie, name) AS (
    SELECT 'team map ' || football_api_name, unnest([football_api_name, odds_api_name]) FROM map_teams
    UNION
    SELECT 'participant map ' || participant_name_raw, unnest([participant_name_raw, participant_name_clean])
    FROM map_participants
    UNION
    SELECT 'match feed ' || team_id, team_name FROM team_versions
    UNION
    SELECT 'odds feed ' || TRY_CAST(team ->> '$.team_id' AS BIGINT), team ->> '$.name'
    FROM (SELECT unnest(json_extract(TRY_CAST(data AS JSON), '$.teams[*]')) AS team FROM odds_raw)
),
reachable (team_name, alias) AS (
    SELECT name, name FROM mentions WHERE name <> ''
    UNION
    SELECT team_name, there.name
    FROM reachable
    JOIN mentions AS here ON here.name = alias
    JOIN mentions AS there USING (tie)
    WHERE there.name <> ''
)
SELECT team_name, min(alias) AS group_name, count(*) AS group_size FROM reachable GROUP BY team_name
