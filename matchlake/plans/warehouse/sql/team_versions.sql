SELECT
    TRY_CAST(payload ->> '$.id' AS BIGINT) AS team_id,
    payload ->> '$.name' AS team_name,
    payload ->> '$.shortName' AS short_name,
    payload ->> '$.tla' AS tla,
    payload ->> '$.area.name' AS country,
    * EXCLUDE (data, payload)
FROM (SELECT *, TRY_CAST(data AS JSON) AS payload FROM teams_raw)
