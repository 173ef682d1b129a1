-- Scraped results and fixtures together (repeated games kept), numbered per
-- competition by kick-off with unparsed times first, ties by page and position.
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
),
scraped AS (
SELECT page_id, pos, competition, season, round, time_label, stage, home, away, home_score, away_score,
       half_home, half_away,
       COALESCE(ot_h, CASE WHEN stage IS NOT NULL THEN 0 END) AS ot_home,
       COALESCE(ot_a, CASE WHEN stage IS NOT NULL THEN 0 END) AS ot_away
FROM parts
WHERE time_label <> '' AND home <> '' AND away <> ''
),
labelled AS (
    SELECT s.page_id, s.pos, s.season, s.time_label, CAST(p.fetched_at AS DATE) AS base,
           regexp_replace(trim(s.time_label), '(?i)^(mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,?\s+', '') AS lab
    FROM scraped s JOIN result_pages p ON p.page_id = s.page_id
),
parsed AS (
    SELECT page_id, pos, time_label,
           CASE
             WHEN regexp_matches(lab, '(?i)^(today|tomorrow|yesterday)\b\s*(\d{1,2}:\d{2})?\s*$') THEN
               try_strptime(strftime(base + CAST(CASE lower(regexp_extract(lab, '(?i)^(today|tomorrow|yesterday)\b\s*(\d{1,2}:\d{2})?\s*$', 1))
                                                  WHEN 'today' THEN 0 WHEN 'tomorrow' THEN 1 ELSE -1 END AS INTEGER), '%Y-%m-%d')
                            || ' ' || COALESCE(NULLIF(regexp_extract(lab, '(?i)^(today|tomorrow|yesterday)\b\s*(\d{1,2}:\d{2})?\s*$', 2), ''), '00:00'),
                            '%Y-%m-%d %H:%M')
             WHEN regexp_matches(lab, '^(\d{1,2})\.(\d{1,2})\.?\s*(\d{1,2}:\d{2})?\s*$') THEN
               try_strptime(CAST(season AS VARCHAR) || '-' || regexp_extract(lab, '^(\d{1,2})\.(\d{1,2})\.?\s*(\d{1,2}:\d{2})?\s*$', 2)
                            || '-' || regexp_extract(lab, '^(\d{1,2})\.(\d{1,2})\.?\s*(\d{1,2}:\d{2})?\s*$', 1) || ' '
                            || COALESCE(NULLIF(regexp_extract(lab, '^(\d{1,2})\.(\d{1,2})\.?\s*(\d{1,2}:\d{2})?\s*$', 3), ''), '00:00'),
                            '%Y-%m-%d %H:%M')
             WHEN regexp_matches(lab, '^(\d{1,2})\s+([A-Za-z]{3,})\.?\s*(\d{1,2}:\d{2})?\s*$') THEN
               try_strptime(regexp_extract(lab, '^(\d{1,2})\s+([A-Za-z]{3,})\.?\s*(\d{1,2}:\d{2})?\s*$', 1) || ' '
                            || upper(substr(regexp_extract(lab, '^(\d{1,2})\s+([A-Za-z]{3,})\.?\s*(\d{1,2}:\d{2})?\s*$', 2), 1, 1))
                            || lower(substr(regexp_extract(lab, '^(\d{1,2})\s+([A-Za-z]{3,})\.?\s*(\d{1,2}:\d{2})?\s*$', 2), 2, 2))
                            || ' ' || CAST(season AS VARCHAR) || ' '
                            || COALESCE(NULLIF(regexp_extract(lab, '^(\d{1,2})\s+([A-Za-z]{3,})\.?\s*(\d{1,2}:\d{2})?\s*$', 3), ''), '00:00'),
                            '%d %b %Y %H:%M')
           END AS kickoff
    FROM labelled
),
kickoffs AS (
SELECT page_id, pos, time_label, kickoff FROM parsed
)
SELECT s.competition,
       CAST(row_number() OVER (PARTITION BY s.competition
                               ORDER BY k.kickoff ASC NULLS FIRST, s.page_id, s.pos) AS INTEGER) AS seq,
       s.page_id, s.pos, k.kickoff, s.home, s.away, s.home_score, s.away_score
FROM scraped s JOIN kickoffs k ON k.page_id = s.page_id AND k.pos = s.pos
