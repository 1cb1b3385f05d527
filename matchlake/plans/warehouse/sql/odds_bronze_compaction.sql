SELECT
    sport,
    event_date,
    sha256(data) AS data_sha256,
    count(*) AS copies,
    min(raw.batch_id) AS first_batch_id,
    first(raw.batch_id ORDER BY raw.loaded_at DESC NULLS FIRST, raw.batch_id DESC) AS batch_id,
    first(raw.loaded_at ORDER BY raw.loaded_at DESC NULLS FIRST) AS loaded_at
FROM odds_raw AS raw
GROUP BY sport, event_date, data_sha256
