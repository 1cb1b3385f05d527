-- uses: played_sides
SELECT
    *,
    rank() OVER (
        PARTITION BY competition, season ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
    ) AS position
FROM (
    SELECT
        competition,
        season,
        team_id,
        count(*) AS played,
        count(*) FILTER (match_result = 'WIN') AS wins,
        count(*) FILTER (match_result = 'DRAW') AS draws,
        count(*) FILTER (match_result = 'LOSS') AS losses,
        sum(goals_for)::BIGINT AS goals_for,
        sum(goals_against)::BIGINT AS goals_against,
        sum(points)::BIGINT AS points,
        sum(if(match_location = 'HOME', points, 0))::BIGINT AS home_points
    FROM played_sides
    GROUP BY competition, season, team_id
)
