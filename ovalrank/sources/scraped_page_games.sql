-- One row per game element of the stored result and fixture pages, in page order,
-- with its round header, time label, stage, teams, scores and period scores.
WITH cut AS (
    SELECT page_id, competition, season,
           string_split(regexp_replace(html, '(<div class="event__round|<div[^>]*class="event__match)',
                                       chr(1) || '\1', 'g'), chr(1)) AS chunks
    FROM result_pages
),
elements AS (
    SELECT page_id, competition, season, unnest(chunks) AS c, generate_subscripts(chunks, 1) AS idx
    FROM cut
),
marked AS (
    SELECT *, starts_with(c, '<div class="event__round') AS is_round,
           regexp_matches(c, '^<div[^>]*class="event__match') AS is_match
    FROM elements
),
headed AS (
    SELECT *,
           last_value(CASE WHEN is_round THEN trim(regexp_replace(
                          regexp_extract(c, 'class="event__round[^"]*"[^>]*>(.*?)</div>', 1), '<[^>]+>', '', 'g')) END
                      IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY idx
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS round
    FROM marked
    WHERE is_round OR is_match
),
games AS (
    SELECT page_id, competition, season, round, c,
           CAST(row_number() OVER (PARTITION BY page_id ORDER BY idx) AS INTEGER) AS pos,
           trim(regexp_extract(c, 'class="event__time"[^>]*>([^<]*)', 1)) AS time_label,
           NULLIF(trim(regexp_extract(c, 'class="event__stage"[^>]*>([^<]*)<', 1)), '') AS stage,
           trim(regexp_replace(regexp_extract(c, 'class="event__participant event__participant--home"[^>]*>(.*?)</div>', 1),
                               '<[^>]+>', '', 'g')) AS home,
           trim(regexp_replace(regexp_extract(c, 'class="event__participant event__participant--away"[^>]*>(.*?)</div>', 1),
                               '<[^>]+>', '', 'g')) AS away
    FROM headed
    WHERE is_match
),
parts AS (
    SELECT *,
           TRY_CAST(trim(regexp_extract(c, 'class="event__score event__score--home"[^>]*>([^<]*)<', 1)) AS INTEGER) AS home_score,
           TRY_CAST(trim(regexp_extract(c, 'class="event__score event__score--away"[^>]*>([^<]*)<', 1)) AS INTEGER) AS away_score,
           TRY_CAST(NULLIF(regexp_extract(c, 'class="event__part event__part--home event__part--1"[^>]*>\s*\(?\s*(\d+)\s*\)?\s*<', 1), '') AS INTEGER) AS half_home,
           TRY_CAST(NULLIF(regexp_extract(c, 'class="event__part event__part--away event__part--1"[^>]*>\s*\(?\s*(\d+)\s*\)?\s*<', 1), '') AS INTEGER) AS half_away,
           TRY_CAST(NULLIF(regexp_extract(c, 'class="event__part event__part--home event__part--OT"[^>]*>\s*\(?\s*(\d+)\s*\)?\s*<', 1), '') AS INTEGER) AS ot_h,
           TRY_CAST(NULLIF(regexp_extract(c, 'class="event__part event__part--away event__part--OT"[^>]*>\s*\(?\s*(\d+)\s*\)?\s*<', 1), '') AS INTEGER) AS ot_a
    FROM games
)
SELECT page_id, pos, competition, season, round, time_label, stage, home, away, home_score, away_score,
       half_home, half_away,
       COALESCE(ot_h, CASE WHEN stage IS NOT NULL THEN 0 END) AS ot_home,
       COALESCE(ot_a, CASE WHEN stage IS NOT NULL THEN 0 END) AS ot_away
FROM parts
WHERE time_label <> '' AND home <> '' AND away <> ''
