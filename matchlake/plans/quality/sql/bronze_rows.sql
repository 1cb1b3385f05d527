SELECT *, TRY_CAST(data AS JSON) AS payload
FROM (
    SELECT 'matches_raw' AS source_table, competition, batch_id, loaded_at, data FROM matches_raw
    UNION ALL
    SELECT 'teams_raw', competition, batch_id, loaded_at, data FROM teams_raw
    UNION ALL
    SELECT 'odds_raw', sport, batch_id, loaded_at, data FROM odds_raw
)
