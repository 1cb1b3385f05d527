-- uses: event_snapshots
SELECT odds_event_id, max(COLUMNS(* EXCLUDE (odds_event_id)))
FROM event_snapshots
GROUP BY odds_event_id
