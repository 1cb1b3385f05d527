-- uses: quotes
SELECT DISTINCT ON (price_id) *
FROM (
    SELECT quotes.* EXCLUDE (event_date)
        REPLACE (coalesce(participant_name_clean, participant_name) AS participant_name)
    FROM quotes
    LEFT JOIN map_participants USING (participant_name_raw)
)
ORDER BY loaded_at DESC NULLS FIRST, batch_id DESC, odds_updated_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
