SELECT
    payload ->> '$.event_id' AS odds_event_id,
    TRY_CAST(regexp_replace(payload ->> '$.event_date', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS event_at_utc,
    list_max([(t ->> '$.name') FOR t IN home]) AS home_team_name,
    list_max([(t ->> '$.name') FOR t IN away]) AS away_team_name,
    list_max([TRY_CAST(t ->> '$.team_id' AS BIGINT) FOR t IN home]) AS home_team_odds_id,
    list_max([TRY_CAST(t ->> '$.team_id' AS BIGINT) FOR t IN away]) AS away_team_odds_id,
    replace(payload ->> '$.score.event_status', 'STATUS_', '') AS match_status,
    TRY_CAST(payload ->> '$.score.score_home' AS INTEGER) AS home_goals,
    TRY_CAST(payload ->> '$.score.score_away' AS INTEGER) AS away_goals,
    payload ->> '$.score.venue_name' AS venue_name,
    payload ->> '$.schedule.season_type' AS season_name,
    TRY_CAST(payload ->> '$.sport_id' AS INTEGER) AS sport_id,
    batch_id,
    loaded_at
FROM (
    SELECT
        *,
        [t FOR t IN teams IF (t ->> '$.is_home') = 'true'] AS home,
        [t FOR t IN teams IF (t ->> '$.is_away') = 'true'] AS away
    FROM (SELECT *, TRY_CAST(data AS JSON) AS payload, json_extract(payload, '$.teams[*]') AS teams FROM odds_raw)
    WHERE len(teams) > 0
)
