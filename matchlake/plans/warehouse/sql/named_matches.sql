-- uses: int_matches_normalized
SELECT
    *,
    coalesce((SELECT odds_api_name FROM map_teams WHERE football_api_name = home_team_norm), home_team_norm)
        AS home_link,
    coalesce((SELECT odds_api_name FROM map_teams WHERE football_api_name = away_team_norm), away_team_norm)
        AS away_link
FROM int_matches_normalized
