-- uses: match_versions
SELECT DISTINCT ON (match_id) *
FROM match_versions
ORDER BY loaded_at DESC NULLS FIRST, batch_id DESC, COLUMNS(*) DESC NULLS LAST
