-- Sport and type id-to-name rows of the country pages; an id named on several pages
-- keeps the name of the latest fetched page (ties: greater page id).
WITH pages AS (
    SELECT page_id, fetched_at, json_extract(body, '$.content') AS c FROM country_pages
),
entries AS (
    SELECT page_id, fetched_at, 'sport' AS lookup, unnest(json_keys(c, '$.sportLookup')) AS k, c
    FROM pages
    UNION ALL
    SELECT page_id, fetched_at, 'type' AS lookup, unnest(json_keys(c, '$.typeLookup')) AS k, c
    FROM pages
),
named AS (
    SELECT lookup, page_id, fetched_at,
           CASE WHEN regexp_matches(trim(k), '^-?[0-9]+(\.0+)?$')
                THEN TRY_CAST(regexp_extract(trim(k), '^(-?[0-9]+)', 1) AS INTEGER) END AS id,
           json_extract_string(c, '$.' || CASE lookup WHEN 'sport' THEN 'sportLookup' ELSE 'typeLookup' END
                                   || '."' || k || '"') AS name
    FROM entries
)
SELECT lookup, id, arg_max(name, struct_pack(f := fetched_at, p := page_id)) AS name
FROM named
WHERE id IS NOT NULL
GROUP BY lookup, id
