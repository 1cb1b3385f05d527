-- uses: played_matches
SELECT
    ['competition_month', 'competition', 'month', 'total'][1 + grouping(competition, month_pl)] AS level,
    competition,
    month_pl,
    count(*) AS matches,
    count(*) FILTER (home_score > away_score) AS home_wins,
    count(*) FILTER (home_score = away_score) AS draws,
    count(*) FILTER (home_score < away_score) AS away_wins,
    len(list_distinct(list(home_team_id) || list(away_team_id))) AS teams,
    avg(home_score) AS avg_home_goals,
    avg(away_score) AS avg_away_goals
FROM (
    SELECT *, date_trunc('month', timezone('Europe/Warsaw', timezone('UTC', match_at_utc)))::DATE AS month_pl
    FROM played_matches
)
GROUP BY CUBE (competition, month_pl)
HAVING count(*) > 0
