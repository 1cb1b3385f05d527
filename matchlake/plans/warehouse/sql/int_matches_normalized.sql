-- uses: stg_matches
SELECT
    *,
    coalesce((SELECT odds_api_name FROM map_teams WHERE football_api_name = home_team_name), home_team_name)
        AS home_team_norm,
    coalesce((SELECT odds_api_name FROM map_teams WHERE football_api_name = away_team_name), away_team_name)
        AS away_team_norm
FROM stg_matches
