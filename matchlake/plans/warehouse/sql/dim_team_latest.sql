-- uses: team_versions
SELECT DISTINCT ON (team_id)
    * EXCLUDE (competition, batch_id, loaded_at),
    count(DISTINCT competition) OVER (PARTITION BY team_id) AS competitions
FROM team_versions
WHERE team_id IS NOT NULL
ORDER BY loaded_at DESC, batch_id DESC, team_name DESC, short_name DESC, tla DESC, country DESC
