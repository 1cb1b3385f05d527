-- uses: played_matches, matches_with_odds_nearest, sportsbook_closing_quotes
SELECT
    *,
    CASE
        WHEN sportsbooks = 0 THEN NULL
        WHEN round(home_implied_prob, 9) > round(greatest(away_implied_prob, draw_implied_prob), 9) THEN 'HOME_WIN'
        WHEN round(away_implied_prob, 9) > round(greatest(home_implied_prob, draw_implied_prob), 9) THEN 'AWAY_WIN'
        ELSE 'DRAW'
    END AS market_predicted_result,
    market_predicted_result = actual_result AS market_correct,
    sportsbooks > 0 AS has_complete_odds
FROM (
    SELECT
        match_id,
        competition,
        actual_result,
        odds_event_id,
        count(sportsbook_id) AS sportsbooks,
        avg(COLUMNS('_implied_prob$'))
    FROM played_matches
    JOIN matches_with_odds_nearest USING (match_id, competition)
    LEFT JOIN sportsbook_closing_quotes USING (odds_event_id)
    GROUP BY match_id, competition, actual_result, odds_event_id
)
