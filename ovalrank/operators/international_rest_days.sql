-- Rest days of men's international scoring rows, 2003 to 2015: days since each side's
-- latest strictly earlier game (any opponent), null for a first game. Built on the
-- international scoring rows.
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
played AS (
    SELECT m.*, CAST(m.kickoff AS DATE) AS game_date, year(m.kickoff) AS year,
           TRY_CAST(m.team_id AS INTEGER) AS a_id, TRY_CAST(m.opponent_id AS INTEGER) AS b_id
    FROM matches m
    WHERE m.status = 'C' AND m.team_score IS NOT NULL AND m.opponent_score IS NOT NULL
),
resolved AS (
    SELECT p.*, a.name AS a_name, a.country_name AS a_country, a.sport_id AS a_sport, a.type_id AS a_type,
           b.name AS b_name, b.country_name AS b_country, b.sport_id AS b_sport, b.type_id AS b_type
    FROM played p
    JOIN periods a ON a.team_id = p.a_id
         AND (a.valid_from IS NULL OR p.game_date >= a.valid_from)
         AND (a.valid_until IS NULL OR p.game_date <= a.valid_until)
    JOIN periods b ON b.team_id = p.b_id
         AND (b.valid_from IS NULL OR p.game_date >= b.valid_from)
         AND (b.valid_until IS NULL OR p.game_date <= b.valid_until)
),
cohort AS (
    SELECT c.competition, r.*,
           CASE WHEN r.venue_country = r.a_country THEN 'offense_home'
                WHEN r.venue_country = r.b_country THEN 'defense_home'
                ELSE 'neutral' END AS field_a
    FROM resolved r
    JOIN competitions c ON c.kind = 'international'
         AND r.a_sport = c.sport_id AND r.a_type = c.type_id
         AND r.b_sport = c.sport_id AND r.b_type = c.type_id
    WHERE r.year BETWEEN c.first_year AND c.last_year
      AND NOT (c.drop_nil_nil AND r.team_score = 0 AND r.opponent_score = 0)
),
scoring AS (
SELECT competition, match_id, year, game_date, a_id AS team_id, a_name AS team, a_country AS team_country,
       b_id AS opponent_id, b_name AS opponent, b_country AS opponent_country, field_a AS field,
       team_score, opponent_score
FROM cohort
UNION ALL
SELECT competition, match_id, year, game_date, b_id AS team_id, b_name AS team, b_country AS team_country,
       a_id AS opponent_id, a_name AS opponent, a_country AS opponent_country,
       CASE field_a WHEN 'offense_home' THEN 'defense_home' WHEN 'defense_home' THEN 'offense_home'
                    ELSE 'neutral' END AS field,
       opponent_score AS team_score, team_score AS opponent_score
FROM cohort
),
men AS (
    SELECT * FROM scoring WHERE competition = 'men' AND year BETWEEN 2003 AND 2015
),
days AS (
    SELECT DISTINCT team_id, game_date FROM men
),
prev AS (
    SELECT team_id, game_date,
           lag(game_date) OVER (PARTITION BY team_id ORDER BY game_date) AS prev_date
    FROM days
)
SELECT m.match_id, m.team_id, m.opponent_id, m.game_date,
       CAST(m.game_date - t.prev_date AS INTEGER) AS team_rest,
       CAST(m.game_date - o.prev_date AS INTEGER) AS opponent_rest
FROM men m
JOIN prev t ON t.team_id = m.team_id AND t.game_date = m.game_date
LEFT JOIN prev o ON o.team_id = m.opponent_id AND o.game_date = m.game_date
