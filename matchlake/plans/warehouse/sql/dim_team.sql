-- uses: stg_teams
SELECT DISTINCT * EXCLUDE (competition, batch_id, loaded_at) FROM stg_teams
