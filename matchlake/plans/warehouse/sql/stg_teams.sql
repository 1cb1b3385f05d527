-- uses: team_versions
SELECT DISTINCT ON (competition, team_id) *
FROM team_versions
ORDER BY loaded_at DESC NULLS FIRST, batch_id DESC, COLUMNS(*) DESC NULLS LAST
