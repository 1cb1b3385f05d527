-- uses: played_sides
SELECT
    competition,
    team_id,
    string_agg(match_result[1], '' ORDER BY recency DESC) AS form,
    sum(points)::BIGINT AS points_last_5,
    avg(goals_for) AS avg_goals_last_5,
    max(match_at_utc) AS last_match_at_utc,
    rank() OVER (PARTITION BY competition ORDER BY sum(points) DESC) AS form_rank
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY competition, team_id ORDER BY match_at_utc DESC, match_id DESC, match_location DESC
        ) AS recency
    FROM played_sides
)
WHERE recency <= 5
GROUP BY competition, team_id
