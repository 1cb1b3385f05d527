-- uses: priced_matches, pre_match_form
SELECT
    (home.points_before - away.points_before)::INTEGER AS form_gap,
    count(*) AS matches,
    count(*) FILTER (actual_result = 'HOME_WIN') AS home_wins,
    count(*) FILTER (actual_result = 'DRAW') AS draws,
    count(*) FILTER (actual_result = 'AWAY_WIN') AS away_wins,
    sum(fair['HOME_WIN']) AS expected_home_wins,
    count(*) FILTER (market_correct) AS market_hits
FROM priced_matches
JOIN pre_match_form AS home USING (match_id)
JOIN pre_match_form AS away USING (match_id)
WHERE home.match_location = 'HOME' AND home.matches_before = 5
    AND away.match_location = 'AWAY' AND away.matches_before = 5
GROUP BY form_gap
