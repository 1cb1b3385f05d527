-- uses: played_sides
SELECT
    *,
    rank() OVER (
        PARTITION BY competition, season, match_date_pl ORDER BY points DESC, goal_difference DESC, goals_for DESC
    ) AS position
FROM (
    SELECT
        competition,
        season,
        days.match_date_pl,
        team_id,
        count(*) AS played,
        sum(points)::BIGINT AS points,
        (sum(goals_for) - sum(goals_against))::BIGINT AS goal_difference,
        sum(goals_for)::BIGINT AS goals_for
    FROM (SELECT DISTINCT competition, season, match_date_pl FROM played_sides) AS days
    JOIN played_sides USING (competition, season)
    WHERE played_sides.match_date_pl <= days.match_date_pl
    GROUP BY competition, season, days.match_date_pl, team_id
)
