-- uses: match_sides, played_sides
SELECT
    match_id,
    match_location,
    team_id,
    competition,
    count(points) AS matches_before,
    coalesce(sum(points), 0)::BIGINT AS points_before,
    avg(goals_for) AS avg_goals_for,
    avg(goals_against) AS avg_goals_against,
    max(match_at_utc) AS previous_match_at_utc
FROM (
    SELECT
        side.match_id, side.match_location, side.team_id, side.competition,
        earlier.points, earlier.goals_for, earlier.goals_against, earlier.match_at_utc
    FROM match_sides AS side
    LEFT JOIN played_sides AS earlier
        ON earlier.competition = side.competition
        AND earlier.team_id = side.team_id
        AND earlier.match_at_utc < side.match_at_utc
    WHERE side.match_id IS NOT NULL AND side.match_at_utc IS NOT NULL
        AND side.team_id IS NOT NULL AND side.opponent_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side.match_id, side.match_location
        ORDER BY earlier.match_at_utc DESC, earlier.match_id DESC, earlier.match_location DESC
    ) <= 5
)
GROUP BY match_id, match_location, team_id, competition
