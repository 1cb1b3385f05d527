-- uses: bronze_rows
SELECT
    source_table,
    competition,
    batch_id,
    loaded_at,
    CASE
        WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'NO_PAYLOAD'
        WHEN source_table <> 'odds_raw' THEN CASE
            WHEN TRY_CAST(payload ->> '$.id' AS BIGINT) IS NULL THEN 'NO_ID'
            WHEN json_type(payload, '$.id') = 'VARCHAR' AND (payload ->> '$.id') !~ '[+-]?\d+' THEN 'NO_ID'
        END
        WHEN (payload ->> '$.event_id') IS NULL THEN 'NO_ID'
        WHEN len(json_extract(payload, '$.teams[*]')) = 0 THEN 'NO_TEAMS'
        WHEN list_bool_or([
            (price ->> '$.id') IS NULL
            FOR price IN json_extract(payload, '$.markets[*].participants[*].lines[*].prices.*')
        ]) THEN 'NO_PRICE_ID'
    END AS reason,
    data
FROM bronze_rows
WHERE reason IS NOT NULL
