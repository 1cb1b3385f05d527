-- uses: bronze_rows
SELECT
    source_table,
    batch_id,
    count(*) AS row_count,
    count(*) - count(record_id) AS rows_without_id,
    count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (batch_id = first_batch_id) AS new_records,
    count(DISTINCT loaded_at) AS loads,
    count(*) FILTER (loaded_at > try_strptime(batch_id, '%Y%m%d_%H%M%S') + INTERVAL 1 HOUR) AS late_rows
FROM (
    SELECT
        source_table,
        batch_id,
        loaded_at,
        if(source_table = 'odds_raw', payload ->> '$.event_id', TRY_CAST(payload ->> '$.id' AS BIGINT)::VARCHAR)
            AS record_id,
        min(batch_id) OVER (PARTITION BY source_table, record_id) AS first_batch_id
    FROM bronze_rows
)
GROUP BY source_table, batch_id
