-- uses: match_sides, int_matches_with_odds
SELECT
    md5(array_to_string([coalesce(p, '_dbt_utils_surrogate_key_null_') FOR p IN [match_id::VARCHAR, team]], '-'))
        AS team_match_pk,
    match_id, match_at_utc, competition, season_name,
    team, opponent, match_location, goals_for, goals_against,
    TRY_CAST(goals_for::BIGINT - goals_against AS INTEGER) AS goal_differential,
    points, match_result, batch_id, loaded_at
FROM match_sides
JOIN (SELECT match_id AS linked_id, season_name FROM int_matches_with_odds) ON linked_id IS NOT DISTINCT FROM match_id
WHERE match_status = 'FINISHED'
