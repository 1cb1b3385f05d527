-- uses: fct_team_match_stats
SELECT
    team, competition, history[n].match_at_utc AS match_at_utc,
    history[n].match_result AS match_result,
    history[n].points AS points,
    list_sum([m.points FOR m IN history[n:n + 4]])::BIGINT AS points_last_5,
    list_avg([m.goals_for FOR m IN history[n:n + 4]]) AS avg_goals_last_5,
    n AS match_number_desc
FROM (
    SELECT
        team,
        competition,
        list(side ORDER BY match_at_utc DESC NULLS FIRST, match_id DESC NULLS FIRST, match_location DESC) AS history,
        unnest(generate_series(1, count(*))) AS n
    FROM fct_team_match_stats AS side
    GROUP BY team, competition
)
