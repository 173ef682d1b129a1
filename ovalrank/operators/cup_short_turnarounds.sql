-- Pairs of played 2015 international matches one to four days apart that share a team
-- name, the earlier one in an event whose label contains 'Cup'; the shared name is the
-- earlier match's side-A name when it is shared, else its side-B name.
WITH elements AS (
    SELECT page_id, fetched_at,
           unnest(json_extract(body, '$.content[*]')) AS m,
           generate_subscripts(json_extract(body, '$.content[*]'), 1) AS pos
    FROM match_pages
),
typed AS (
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
    FROM elements
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id
                                 ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM typed
    WHERE match_id IS NOT NULL
),
matches AS (
SELECT match_id, description, venue_id, venue_name, venue_city, venue_country,
       time_millis, gmt_offset,
       make_timestamp(time_millis * 1000
                      + CAST(round(COALESCE(gmt_offset, 0.0) * 3600 * 1000000) AS BIGINT)) AS kickoff,
       attendance, team_id, team_name, team_abbr, opponent_id, opponent_name, opponent_abbr,
       team_score, opponent_score, status, outcome, event_id, event_label
FROM ranked
WHERE rn = 1
),
played AS (
    SELECT match_id, CAST(kickoff AS DATE) AS d, team_name, opponent_name, event_label
    FROM matches
    WHERE year(kickoff) = 2015 AND status = 'C' AND team_score IS NOT NULL
      AND opponent_score IS NOT NULL AND NOT (team_score = 0 AND opponent_score = 0)
)
SELECT g2.d AS game_date, CAST(g2.d - g1.d AS INTEGER) AS rest,
       CASE WHEN g1.team_name IN (g2.team_name, g2.opponent_name) THEN g1.team_name
            ELSE g1.opponent_name END AS team,
       g2.match_id, g1.match_id AS earlier_match_id
FROM played g1
JOIN played g2 ON g2.d - g1.d BETWEEN 1 AND 4
     AND (g1.team_name IN (g2.team_name, g2.opponent_name)
          OR g1.opponent_name IN (g2.team_name, g2.opponent_name))
WHERE contains(g1.event_label, 'Cup')
