-- One row per country id over all country pages, from the latest fetched page (ties:
-- greater page id), with the teams value kept as JSON text.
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
           CASE WHEN json_type(c, '$.teams') IS NULL OR json_type(c, '$.teams') = 'NULL' THEN NULL
                ELSE CAST(json_extract(c, '$.teams') AS VARCHAR) END AS teams_json
    FROM countries
)
SELECT country_id,
       arg_max(struct_pack(n := country_name, t := teams_json), struct_pack(f := fetched_at, p := page_id)).n AS country_name,
       arg_max(struct_pack(n := country_name, t := teams_json), struct_pack(f := fetched_at, p := page_id)).t AS teams_json
FROM typed
WHERE country_id IS NOT NULL
GROUP BY country_id
