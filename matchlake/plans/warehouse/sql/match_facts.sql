-- uses: stg_matches
SELECT
    match_id,
    competition,
    match_at_utc,
    timezone('Europe/Warsaw', timezone('UTC', match_at_utc)) AS match_at_pl,
    match_at_pl::DATE AS match_date_pl,
    strftime(match_at_pl, '%H:%M') AS match_time_pl,
    COLUMNS('_team_name$'),
    COLUMNS('_score$'),
    match_status,
    ['AWAY_WIN', 'DRAW', 'HOME_WIN'][2 + coalesce(sign(home_score::BIGINT - away_score), 0)] AS result,
    loaded_at
FROM stg_matches
