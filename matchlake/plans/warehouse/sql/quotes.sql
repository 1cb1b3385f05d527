-- uses: price_entries
SELECT
    odds_event_id,
    TRY_CAST(regexp_replace(kickoff, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS event_at_utc,
    TRY_CAST(market ->> '$.market_id' AS INTEGER) AS market_id,
    market ->> '$.name' AS market_name,
    market ->> '$.market_description' AS market_description,
    TRY_CAST(participant ->> '$.id' AS BIGINT) AS participant_id,
    participant ->> '$.name' AS participant_name_raw,
    nullif(participant_name_raw, '') AS participant_name,
    participant ->> '$.type' AS participant_type,
    line ->> '$.id' AS line_id,
    line ->> '$.value' AS line_value,
    TRY_CAST(book AS INTEGER) AS sportsbook_id,
    price ->> '$.id' AS price_id,
    TRY_CAST(price ->> '$.price' AS INTEGER) AS odds_price,
    TRY_CAST(price ->> '$.price_delta' AS INTEGER) AS price_delta,
    MAP {'true': true, 'false': false}[price ->> '$.is_main_line'] AS is_main_line,
    TRY_CAST(regexp_replace(price ->> '$.updated_at', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS odds_updated_at,
    TRY_CAST(regexp_replace(price ->> '$.closed_at', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS odds_closed_at,
    batch_id,
    loaded_at,
    event_date
FROM price_entries
