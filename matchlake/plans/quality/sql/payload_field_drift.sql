-- uses: bronze_rows
WITH RECURSIVE nodes (source_table, batch_id, path, node) AS (
    SELECT source_table, batch_id, '', payload FROM bronze_rows WHERE json_type(payload) = 'OBJECT'
    UNION ALL
    SELECT
        source_table,
        batch_id,
        path || CASE WHEN name IS NULL THEN '[]' WHEN ends_with(path, '.prices') THEN '.*' ELSE '.' || name END,
        child
    FROM (
        SELECT
            source_table,
            batch_id,
            path,
            unnest(json_keys(node)) AS name,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
)
SELECT
    source_table,
    path[2:] AS field_path,
    CASE
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(node))
    END AS json_kind,
    count(*) AS occurrences,
    min(batch_id) AS first_batch_id,
    max(batch_id) AS last_batch_id
FROM nodes
WHERE path <> ''
GROUP BY ALL
