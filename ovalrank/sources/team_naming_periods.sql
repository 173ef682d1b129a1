-- Team naming periods: for the latest fetch of each country, one row per team of its
-- teams array and per naming entry, with sport, type, display name and validity dates.
WITH countries AS (
    SELECT page_id, fetched_at, unnest(json_extract(body, '$.content.countries[*]')) AS c
    FROM country_pages
),
typed AS (
    SELECT page_id, fetched_at,
           CASE WHEN regexp_matches(trim(json_extract_string(c, '$.id')), '^-?[0-9]+(\.0+)?$')
                THEN TRY_CAST(regexp_extract(trim(json_extract_string(c, '$.id')), '^(-?[0-9]+)', 1) AS INTEGER)
           END AS country_id,
           json_extract_string(c, '$.name') AS country_name,
           json_extract(c, '$.teams') AS teams
    FROM countries
),
latest AS (
    SELECT country_id,
           arg_max(struct_pack(n := country_name, t := teams), struct_pack(f := fetched_at, p := page_id)) AS v
    FROM typed
    WHERE country_id IS NOT NULL
    GROUP BY country_id
),
team_rows AS (
    SELECT country_id, v.n AS country_name, unnest(json_extract(v.t, '$[*]')) AS t
    FROM latest
    WHERE json_type(v.t) = 'ARRAY'
),
naming_rows AS (
    SELECT country_id, country_name, t, unnest(json_extract(t, '$.naming[*]')) AS n
    FROM team_rows
),
fields AS (
    SELECT country_id, country_name,
           trim(json_extract_string(t, '$.id')) AS team_txt,
           trim(json_extract_string(t, '$.sport')) AS sport_txt,
           trim(json_extract_string(t, '$.type')) AS type_txt,
           json_extract_string(n, '$.name') AS name,
           json_extract_string(n, '$.abbr') AS abbr,
           TRY_CAST(json_extract_string(n, '$.from.millis') AS BIGINT) AS from_ms,
           TRY_CAST(json_extract_string(n, '$.until.millis') AS BIGINT) AS until_ms
    FROM naming_rows
)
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
FROM fields
