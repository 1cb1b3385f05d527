-- uses: stg_matches, stg_teams, stg_odds_events, stg_odds_market_lines, int_team_mapping
-- uses: int_matches_normalized, int_matches_with_odds, fct_matches, fct_match_vs_odds, fct_team_match_stats
-- uses: fct_team_form, fct_daily_competition, dim_team, dim_competition
SELECT 'stg_matches' AS relation, 'silver' AS layer, count(*) AS row_count FROM stg_matches
UNION ALL SELECT 'stg_teams', 'silver', count(*) FROM stg_teams
UNION ALL SELECT 'stg_odds_events', 'silver', count(*) FROM stg_odds_events
UNION ALL SELECT 'stg_odds_market_lines', 'silver', count(*) FROM stg_odds_market_lines
UNION ALL SELECT 'int_team_mapping', 'silver', count(*) FROM int_team_mapping
UNION ALL SELECT 'int_matches_normalized', 'silver', count(*) FROM int_matches_normalized
UNION ALL SELECT 'int_matches_with_odds', 'silver', count(*) FROM int_matches_with_odds
UNION ALL SELECT 'fct_matches', 'gold', count(*) FROM fct_matches
UNION ALL SELECT 'fct_match_vs_odds', 'gold', count(*) FROM fct_match_vs_odds
UNION ALL SELECT 'fct_team_match_stats', 'gold', count(*) FROM fct_team_match_stats
UNION ALL SELECT 'fct_team_form', 'gold', count(*) FROM fct_team_form
UNION ALL SELECT 'fct_daily_competition', 'gold', count(*) FROM fct_daily_competition
UNION ALL SELECT 'dim_team', 'gold', count(*) FROM dim_team
UNION ALL SELECT 'dim_competition', 'gold', count(*) FROM dim_competition
