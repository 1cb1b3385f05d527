-- uses: stg_matches, stg_odds_events, stg_odds_market_lines, int_matches_with_odds, fct_matches
-- uses: fct_match_vs_odds, fct_team_match_stats, fct_team_form, dim_team, dim_date
WITH declared (relation, key_column, required) AS (
    VALUES
        ('map_teams', 'football_api_name', ['odds_api_name']),
        ('map_participants', 'participant_name_raw', ['participant_name_clean']),
        ('stg_matches', 'match_id', ['match_at_utc', 'home_team_name', 'away_team_name']),
        ('stg_odds_events', 'odds_event_id', ['event_at_utc', 'home_team_name', 'away_team_name']),
        ('stg_odds_market_lines', 'price_id', ['odds_event_id', 'market_id']),
        ('int_matches_with_odds', 'match_id', []),
        ('fct_matches', 'match_id', []),
        ('fct_match_vs_odds', 'match_id', []),
        ('fct_team_match_stats', 'team_match_pk', []),
        ('fct_team_form', NULL, ['team', 'competition', 'match_at_utc', 'match_result', 'points']),
        ('dim_team', 'team_id', []),
        ('dim_date', 'calendar_date', [])
),
checks (relation, column_name, check_name) AS (
    SELECT relation, key_column, unnest(['unique', 'not_null']) FROM declared WHERE key_column IS NOT NULL
    UNION ALL SELECT relation, unnest(required), 'not_null' FROM declared
    UNION ALL SELECT 'fct_team_form', 'match_result', 'accepted_values'
    UNION ALL SELECT 'fct_matches', 'match_id', 'no_duplicates'
),
contents (relation, document) AS (
    SELECT 'map_teams', to_json(r) FROM map_teams AS r
    UNION ALL SELECT 'map_participants', to_json(r) FROM map_participants AS r
    UNION ALL SELECT 'stg_matches', to_json(r) FROM stg_matches AS r
    UNION ALL SELECT 'stg_odds_events', to_json(r) FROM stg_odds_events AS r
    UNION ALL SELECT 'stg_odds_market_lines', to_json(r) FROM stg_odds_market_lines AS r
    UNION ALL SELECT 'int_matches_with_odds', to_json(r) FROM int_matches_with_odds AS r
    UNION ALL SELECT 'fct_matches', to_json(r) FROM fct_matches AS r
    UNION ALL SELECT 'fct_match_vs_odds', to_json(r) FROM fct_match_vs_odds AS r
    UNION ALL SELECT 'fct_team_match_stats', to_json(r) FROM fct_team_match_stats AS r
    UNION ALL SELECT 'fct_team_form', to_json(r) FROM fct_team_form AS r
    UNION ALL SELECT 'dim_team', to_json(r) FROM dim_team AS r
    UNION ALL SELECT 'dim_date', to_json(r) FROM dim_date AS r
),
frequencies AS (
    SELECT checks.*, json_extract_string(document, '$.' || column_name) AS value, count(document) AS times
    FROM checks
    LEFT JOIN contents USING (relation)
    GROUP BY ALL
)
SELECT
    relation,
    column_name,
    check_name,
    CASE check_name
        WHEN 'not_null' THEN coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT
        WHEN 'unique' THEN count(value) FILTER (times > 1)
        WHEN 'no_duplicates' THEN count(*) FILTER (times > 1)
        WHEN 'accepted_values' THEN count(*) FILTER (value NOT IN ('WIN', 'DRAW', 'LOSS'))
    END AS failures,
    failures = 0 AS passed
FROM frequencies
GROUP BY relation, column_name, check_name
