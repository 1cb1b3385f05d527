-- uses: priced_matches, match_sides
SELECT
    competition,
    team_id,
    count(*) AS matches,
    sum(points)::BIGINT AS points,
    sum(3 * fair[match_location || '_WIN'] + fair['DRAW']) AS expected_points,
    count(*) FILTER (market_predicted_result = match_location || '_WIN') AS times_favourite
FROM priced_matches
JOIN match_sides USING (match_id, competition)
GROUP BY competition, team_id
