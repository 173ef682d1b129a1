-- Each international match side (A: team, B: opponent) with every naming period of its
-- team id that covers the match date, null bounds open.
WITH m_elements AS (
    SELECT page_id, fetched_at,
           unnest(json_extract(body, '$.content[*]')) AS m,
           generate_subscripts(json_extract(body, '$.content[*]'), 1) AS pos
    FROM match_pages
),
m_typed AS (
    SELECT page_id, fetched_at, pos,
           CASE WHEN regexp_matches(trim(json_extract_string(m, '$.matchId')), '^-?[0-9]+\.0+$')
                THEN regexp_extract(trim(json_extract_string(m, '$.matchId')), '^(-?[0-9]+)', 1)
                ELSE trim(json_extract_string(m, '$.matchId')) END AS match_id,
           json_extract_string(m, '$.description') AS description,
           CASE WHEN regexp_matches(trim(json_extract_string(m, '$.venue.id')), '^-?[0-9]+\.0+$')
                THEN regexp_extract(trim(json_extract_string(m, '$.venue.id')), '^(-?[0-9]+)', 1)
                ELSE trim(json_extract_string(m, '$.venue.id')) END AS venue_id,
           json_extract_string(m, '$.venue.name') AS venue_name,
           json_extract_string(m, '$.venue.city') AS venue_city,
           json_extract_string(m, '$.venue.country') AS venue_country,
           TRY_CAST(json_extract_string(m, '$.time.millis') AS BIGINT) AS time_millis,
           TRY_CAST(json_extract_string(m, '$.time.gmtOffset') AS DOUBLE) AS gmt_offset,
           TRY_CAST(json_extract_string(m, '$.attendance') AS INTEGER) AS attendance,
           CASE WHEN regexp_matches(trim(json_extract_string(m, '$.teams[0].id')), '^-?[0-9]+\.0+$')
                THEN regexp_extract(trim(json_extract_string(m, '$.teams[0].id')), '^(-?[0-9]+)', 1)
                ELSE trim(json_extract_string(m, '$.teams[0].id')) END AS team_id,
           json_extract_string(m, '$.teams[0].name') AS team_name,
           json_extract_string(m, '$.teams[0].abbreviation') AS team_abbr,
           CASE WHEN regexp_matches(trim(json_extract_string(m, '$.teams[1].id')), '^-?[0-9]+\.0+$')
                THEN regexp_extract(trim(json_extract_string(m, '$.teams[1].id')), '^(-?[0-9]+)', 1)
                ELSE trim(json_extract_string(m, '$.teams[1].id')) END AS opponent_id,
           json_extract_string(m, '$.teams[1].name') AS opponent_name,
           json_extract_string(m, '$.teams[1].abbreviation') AS opponent_abbr,
           TRY_CAST(json_extract_string(m, '$.scores[0]') AS INTEGER) AS team_score,
           TRY_CAST(json_extract_string(m, '$.scores[1]') AS INTEGER) AS opponent_score,
           json_extract_string(m, '$.status') AS status,
           json_extract_string(m, '$.outcome') AS outcome,
           CASE WHEN regexp_matches(trim(json_extract_string(m, '$.events[0].id')), '^-?[0-9]+\.0+$')
                THEN regexp_extract(trim(json_extract_string(m, '$.events[0].id')), '^(-?[0-9]+)', 1)
                ELSE trim(json_extract_string(m, '$.events[0].id')) END AS event_id,
           json_extract_string(m, '$.events[0].label') AS event_label
    FROM m_elements
),
m_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id
                                 ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM m_typed
    WHERE match_id IS NOT NULL
),
matches AS (
SELECT match_id, description, venue_id, venue_name, venue_city, venue_country,
       time_millis, gmt_offset,
       make_timestamp(time_millis * 1000
                      + CAST(round(COALESCE(gmt_offset, 0.0) * 3600 * 1000000) AS BIGINT)) AS kickoff,
       attendance, team_id, team_name, team_abbr, opponent_id, opponent_name, opponent_abbr,
       team_score, opponent_score, status, outcome, event_id, event_label
FROM m_ranked
WHERE rn = 1
),
h_countries AS (
    SELECT page_id, fetched_at, unnest(json_extract(body, '$.content.countries[*]')) AS c
    FROM country_pages
),
h_typed AS (
    SELECT page_id, fetched_at,
           CASE WHEN regexp_matches(trim(json_extract_string(c, '$.id')), '^-?[0-9]+(\.0+)?$')
                THEN TRY_CAST(regexp_extract(trim(json_extract_string(c, '$.id')), '^(-?[0-9]+)', 1) AS INTEGER)
           END AS country_id,
           json_extract_string(c, '$.name') AS country_name,
           json_extract(c, '$.teams') AS teams
    FROM h_countries
),
h_latest AS (
    SELECT country_id,
           arg_max(struct_pack(n := country_name, t := teams), struct_pack(f := fetched_at, p := page_id)) AS v
    FROM h_typed
    WHERE country_id IS NOT NULL
    GROUP BY country_id
),
h_team_rows AS (
    SELECT country_id, v.n AS country_name, unnest(json_extract(v.t, '$[*]')) AS t
    FROM h_latest
    WHERE json_type(v.t) = 'ARRAY'
),
h_naming_rows AS (
    SELECT country_id, country_name, t, unnest(json_extract(t, '$.naming[*]')) AS n
    FROM h_team_rows
),
h_fields AS (
    SELECT country_id, country_name,
           trim(json_extract_string(t, '$.id')) AS team_txt,
           trim(json_extract_string(t, '$.sport')) AS sport_txt,
           trim(json_extract_string(t, '$.type')) AS type_txt,
           json_extract_string(n, '$.name') AS name,
           json_extract_string(n, '$.abbr') AS abbr,
           TRY_CAST(json_extract_string(n, '$.from.millis') AS BIGINT) AS from_ms,
           TRY_CAST(json_extract_string(n, '$.until.millis') AS BIGINT) AS until_ms
    FROM h_naming_rows
),
periods AS (
SELECT CASE WHEN regexp_matches(team_txt, '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_extract(team_txt, '^(-?[0-9]+)', 1) AS INTEGER) END AS team_id,
       country_id, country_name,
       CASE WHEN regexp_matches(sport_txt, '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_extract(sport_txt, '^(-?[0-9]+)', 1) AS INTEGER) END AS sport_id,
       CASE WHEN regexp_matches(type_txt, '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_extract(type_txt, '^(-?[0-9]+)', 1) AS INTEGER) END AS type_id,
       COALESCE(name, country_name) AS name,
       abbr,
       CAST(make_timestamp(from_ms * 1000) AS DATE) AS valid_from,
       CAST(make_timestamp(until_ms * 1000) AS DATE) AS valid_until
FROM h_fields
),
sides AS (
    SELECT match_id, CAST(kickoff AS DATE) AS game_date, 'A' AS side, TRY_CAST(team_id AS INTEGER) AS side_id
    FROM matches
    UNION ALL
    SELECT match_id, CAST(kickoff AS DATE) AS game_date, 'B' AS side, TRY_CAST(opponent_id AS INTEGER) AS side_id
    FROM matches
)
SELECT s.match_id, s.side, s.side_id AS team_id, p.name, p.country_name, p.sport_id, p.type_id, p.valid_from
FROM sides s
JOIN periods p ON p.team_id = s.side_id
     AND (p.valid_from IS NULL OR s.game_date >= p.valid_from)
     AND (p.valid_until IS NULL OR s.game_date <= p.valid_until)
