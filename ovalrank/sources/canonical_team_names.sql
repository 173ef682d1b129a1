-- Every raw team spelling of the fixture feeds and season files, per competition, with
-- the canonical name: the alias table's team when the trimmed spelling matches a
-- trimmed alias (case ignored), else the trimmed spelling.
WITH split AS (
    SELECT layout,
           regexp_replace(source_file, '-[0-9]+\.csv$', '') AS competition,
           list_transform(
               regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2
                              THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS f
    FROM season_files
),
file_teams AS (
    SELECT competition,
           CASE layout WHEN 'C' THEN f[3] WHEN 'D' THEN f[3] WHEN 'E' THEN f[2] WHEN 'F' THEN f[3] WHEN 'G' THEN f[2] END AS raw
    FROM split
    UNION ALL
    SELECT competition,
           CASE layout WHEN 'C' THEN f[4] WHEN 'D' THEN f[4] WHEN 'E' THEN f[3] WHEN 'F' THEN f[6] WHEN 'G' THEN f[5] END AS raw
    FROM split
),
spellings AS (
    SELECT DISTINCT competition, raw FROM (
        SELECT competition, home_team AS raw FROM league_feed
        UNION ALL
        SELECT competition, away_team AS raw FROM league_feed
        UNION ALL
        SELECT competition, NULLIF(raw, '') AS raw FROM file_teams
    ) WHERE raw IS NOT NULL
),
aliases AS (
    SELECT DISTINCT competition, lower(trim(alias)) AS alias_key, team FROM team_aliases
)
SELECT s.competition, s.raw, COALESCE(a.team, trim(s.raw)) AS canonical
FROM spellings s
LEFT JOIN aliases a ON a.competition = s.competition AND a.alias_key = lower(trim(s.raw))
