-- uses: bronze_rows, price_entries
WITH fields (source_table, field) AS (
    SELECT
        'matches_raw',
        unnest(['id', 'homeTeam.id', 'awayTeam.id', 'score.fullTime.home', 'score.fullTime.away', 'utcDate'])
    UNION ALL SELECT 'teams_raw', 'id'
    UNION ALL SELECT 'odds_raw', unnest(['sport_id', 'score.score_home', 'score.score_away', 'event_date'])
    UNION ALL SELECT 'odds_raw', 'prices.' || unnest(['key', 'price', 'updated_at', 'closed_at'])
),
documents (holder, of_price, document) AS (
    SELECT source_table, false, payload FROM bronze_rows
    UNION ALL
    SELECT 'odds_raw', true, json_object('prices', json_merge_patch(price, json_object('key', book)))
    FROM price_entries
),
leaves AS (
    SELECT
        source_table,
        field,
        holder,
        json_extract_string(document, '$.' || field) AS leaf,
        regexp_matches(field, '(Date|_date|_at)$') AS is_time,
        if(
            is_time,
            regexp_matches(leaf, '^\d{4}-\d\d-\d\d') AND TRY_CAST(leaf AS TIMESTAMP) IS NOT NULL,
            json_type(document, '$.' || field) = 'DOUBLE' OR regexp_full_match(leaf, '[+-]?\d+')
        ) AS readable
    FROM fields
    LEFT JOIN documents ON holder = source_table AND of_price = starts_with(field, 'prices.')
)
SELECT
    source_table,
    field,
    count(holder) AS checked,
    count(holder) - count(leaf) AS missing,
    count(leaf) FILTER (NOT readable) AS unreadable,
    count(leaf) FILTER (is_time AND readable AND NOT ends_with(leaf, 'Z')) AS not_utc
FROM leaves
GROUP BY source_table, field
