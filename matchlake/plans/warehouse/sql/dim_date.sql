-- uses: match_facts
SELECT unnest(generate_series(min(match_date_pl), max(match_date_pl), INTERVAL 1 DAY))::DATE AS calendar_date
FROM match_facts
