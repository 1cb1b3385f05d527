WITH markets AS (
    SELECT
        * EXCLUDE (data, payload),
        payload ->> '$.event_id' AS odds_event_id,
        payload ->> '$.event_date' AS kickoff,
        unnest(json_extract(payload, '$.markets[*]')) AS market
    FROM (SELECT *, TRY_CAST(data AS JSON) AS payload FROM odds_raw)
),
participants AS (
    SELECT
        * REPLACE (json_merge_patch(market, '{"participants": null}') AS market),
        unnest(json_extract(market, '$.participants[*]')) AS participant
    FROM markets
),
lines AS (
    SELECT
        * REPLACE (json_merge_patch(participant, '{"lines": null}') AS participant),
        unnest(json_extract(participant, '$.lines[*]')) AS line
    FROM participants
)
SELECT
    * REPLACE (json_merge_patch(line, '{"prices": null}') AS line),
    unnest(json_keys(line, '$.prices')) AS book,
    unnest(json_extract(line, '$.prices.*')) AS price
FROM lines
