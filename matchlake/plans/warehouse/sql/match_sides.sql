-- uses: stg_matches
SELECT
    * EXCLUDE (at_home),
    if(at_home, 'HOME', 'AWAY') AS match_location,
    if(at_home, home_team_id, away_team_id) AS team_id,
    if(at_home, away_team_id, home_team_id) AS opponent_id,
    if(at_home, home_team_name, away_team_name) AS team,
    if(at_home, away_team_name, home_team_name) AS opponent,
    if(at_home, home_score, away_score) AS goals_for,
    if(at_home, away_score, home_score) AS goals_against,
    coalesce([0, 1, 3][2 + sign(goals_for::BIGINT - goals_against)], 0) AS points,
    MAP {3: 'WIN', 1: 'DRAW', 0: 'LOSS'}[points] AS match_result
FROM (SELECT *, unnest([true, false]) AS at_home FROM stg_matches)
