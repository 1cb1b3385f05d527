-- uses: event_snapshots
SELECT DISTINCT ON (odds_event_id) *
FROM event_snapshots
WHERE odds_event_id IS NOT NULL
ORDER BY loaded_at DESC NULLS LAST, batch_id DESC, COLUMNS(*) DESC NULLS LAST
