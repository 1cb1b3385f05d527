-- uses: fct_matches, int_matches_with_odds, closing_moneyline
SELECT
    match_id,
    competition,
    match_date_pl,
    COLUMNS('_team_name$|_score$'),
    result AS actual_result,
    COLUMNS('_odds$'),
    if(home_odds < 0, -home_odds, 100) / (abs(nullif(home_odds, 0)) + 100) AS home_implied_prob,
    if(away_odds < 0, -away_odds, 100) / (abs(nullif(away_odds, 0)) + 100) AS away_implied_prob,
    if(draw_odds < 0, -draw_odds, 100) / (abs(nullif(draw_odds, 0)) + 100) AS draw_implied_prob,
    CASE
        WHEN home_odds + away_odds + draw_odds IS NULL THEN NULL
        WHEN home_odds < least(away_odds, draw_odds) THEN 'HOME_WIN'
        WHEN away_odds < least(home_odds, draw_odds) THEN 'AWAY_WIN'
        ELSE 'DRAW'
    END AS market_predicted_result,
    market_predicted_result = result AS market_correct,
    market_predicted_result IS NOT NULL AS has_complete_odds
FROM fct_matches
LEFT JOIN (SELECT match_id, odds_event_id FROM int_matches_with_odds) USING (match_id)
LEFT JOIN closing_moneyline USING (odds_event_id)
