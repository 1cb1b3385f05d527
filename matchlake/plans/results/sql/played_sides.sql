-- uses: match_sides, played_matches
SELECT
    *,
    (year(match_at_utc) - (month(match_at_utc) < 7)::INTEGER)::INTEGER AS season,
    timezone('Europe/Warsaw', timezone('UTC', match_at_utc))::DATE AS match_date_pl
FROM match_sides
SEMI JOIN played_matches USING (match_id)
