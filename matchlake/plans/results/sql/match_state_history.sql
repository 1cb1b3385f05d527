-- uses: match_versions
WITH polls AS (
    SELECT DISTINCT ON (match_id, batch_id) *
    FROM match_versions
    WHERE match_id IS NOT NULL
    ORDER BY match_at_utc DESC, match_status DESC, home_score DESC, away_score DESC
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY match_id ORDER BY batch_id) - row_number() OVER (
            PARTITION BY match_id, match_at_utc, match_status, home_score, away_score ORDER BY batch_id
        ) AS island
    FROM polls
)
SELECT
    match_id,
    row_number() OVER runs AS version_no,
    match_at_utc,
    match_status,
    home_score,
    away_score,
    min(batch_id) AS from_batch_id,
    lead(min(batch_id)) OVER runs AS to_batch_id,
    count(*) AS batches
FROM islands
GROUP BY match_id, match_at_utc, match_status, home_score, away_score, island
WINDOW runs AS (PARTITION BY match_id ORDER BY min(batch_id))
