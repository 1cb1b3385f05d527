-- uses: stg_matches
SELECT competition AS competition_code, coalesce(display_name, competition) AS competition_name
FROM (SELECT DISTINCT competition FROM stg_matches)
LEFT JOIN (
    -- Display names of the competitions that have one.
    VALUES
        ('PL', 'Premier League'),
        ('BL1', 'Bundesliga'),
        ('PD', 'La Liga'),
        ('SA', 'Serie A'),
        ('CL', 'Champions League')
) AS names (competition, display_name) USING (competition)
