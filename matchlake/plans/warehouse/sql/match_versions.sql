SELECT
    TRY_CAST(payload ->> '$.id' AS BIGINT) AS match_id,
    TRY_CAST(regexp_replace(payload ->> '$.utcDate', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS match_at_utc,
    payload ->> '$.status' AS match_status,
    TRY_CAST(payload ->> '$.homeTeam.id' AS BIGINT) AS home_team_id,
    payload ->> '$.homeTeam.name' AS home_team_name,
    TRY_CAST(payload ->> '$.awayTeam.id' AS BIGINT) AS away_team_id,
    payload ->> '$.awayTeam.name' AS away_team_name,
    TRY_CAST(payload ->> '$.score.fullTime.home' AS INTEGER) AS home_score,
    TRY_CAST(payload ->> '$.score.fullTime.away' AS INTEGER) AS away_score,
    * EXCLUDE (data, payload)
FROM (SELECT *, TRY_CAST(data AS JSON) AS payload FROM matches_raw)
