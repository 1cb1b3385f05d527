-- uses: named_matches, stg_odds_events
SELECT * EXCLUDE (home_link, away_link)
FROM named_matches
LEFT JOIN (
    SELECT
        home_team_name AS home_link,
        away_team_name AS away_link,
        odds_event_id,
        match_status AS odds_match_status,
        COLUMNS('_goals$|^(venue|season)_name$'),
        event_at_utc AS odds_event_at_utc
    FROM stg_odds_events
) USING (home_link, away_link)
