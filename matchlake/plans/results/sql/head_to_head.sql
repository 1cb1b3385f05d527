-- uses: played_sides
SELECT
    team_id AS team_a_id,
    opponent_id AS team_b_id,
    count(*) AS meetings,
    count(*) FILTER (goals_for > goals_against) AS team_a_wins,
    count(*) FILTER (goals_for = goals_against) AS draws,
    count(*) FILTER (goals_for < goals_against) AS team_b_wins,
    sum(goals_for)::BIGINT AS team_a_goals,
    sum(goals_against)::BIGINT AS team_b_goals,
    last(match_id ORDER BY match_at_utc, match_id) AS last_match_id
FROM played_sides
WHERE team_id < opponent_id
GROUP BY team_id, opponent_id
