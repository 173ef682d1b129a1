-- Typed games from headerless season result lines, one row per line.
-- Fields are split on commas outside double quotes (doubled quotes undone), bound by
-- position per layout, empty fields are null; team names go through team_aliases.
WITH lines AS (
    SELECT source_file, line_no, layout,
           regexp_replace(line, '\r$', '') AS line
    FROM season_files
),
split AS (
    SELECT source_file, line_no, layout,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2
                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS f
    FROM lines
),
fields AS (
    SELECT source_file, line_no, layout,
           regexp_replace(source_file, '-[0-9]+\.csv$', '') AS competition,
           TRY_CAST(regexp_extract(source_file, '-([0-9]+)\.csv$', 1) AS INTEGER) AS file_season,
           list_transform(f, lambda x: NULLIF(x, '')) AS f
    FROM split
),
bound AS (
    SELECT source_file, line_no, competition, layout,
           CASE layout WHEN 'C' THEN f[1] WHEN 'D' THEN f[1] WHEN 'F' THEN f[2] WHEN 'G' THEN f[1] END AS season_txt,
           file_season,
           CASE layout WHEN 'C' THEN f[2] WHEN 'D' THEN f[2] WHEN 'E' THEN f[1] WHEN 'F' THEN f[1] WHEN 'G' THEN f[6] END AS date_txt,
           CASE layout WHEN 'C' THEN f[3] WHEN 'D' THEN f[3] WHEN 'E' THEN f[2] WHEN 'F' THEN f[3] WHEN 'G' THEN f[2] END AS home_txt,
           CASE layout WHEN 'C' THEN f[4] WHEN 'D' THEN f[4] WHEN 'E' THEN f[3] WHEN 'F' THEN f[6] WHEN 'G' THEN f[5] END AS away_txt,
           CASE layout WHEN 'C' THEN f[5] WHEN 'D' THEN f[5] WHEN 'E' THEN f[4] WHEN 'F' THEN f[4] WHEN 'G' THEN f[3] END AS hs,
           CASE layout WHEN 'C' THEN f[6] WHEN 'D' THEN f[6] WHEN 'E' THEN f[5] WHEN 'F' THEN f[5] WHEN 'G' THEN f[4] END AS as_,
           CASE layout WHEN 'C' THEN f[7] WHEN 'D' THEN f[7] WHEN 'E' THEN f[6] END AS h1,
           CASE layout WHEN 'C' THEN f[8] WHEN 'D' THEN f[8] WHEN 'E' THEN f[7] END AS a1,
           CASE layout WHEN 'C' THEN f[9] WHEN 'D' THEN f[9] WHEN 'E' THEN f[8] END AS h2,
           CASE layout WHEN 'C' THEN f[10] WHEN 'D' THEN f[10] WHEN 'E' THEN f[9] END AS a2,
           CASE layout WHEN 'D' THEN f[11] END AS haet,
           CASE layout WHEN 'D' THEN f[12] END AS aaet,
           CASE layout WHEN 'D' THEN f[13] END AS aet_txt,
           CASE layout WHEN 'F' THEN f[7] WHEN 'G' THEN f[7] END AS venue
    FROM fields
),
aliases AS (
    SELECT DISTINCT competition, lower(trim(alias)) AS alias_key, team FROM team_aliases
)
SELECT b.source_file, b.line_no, b.competition,
       COALESCE(TRY_CAST(trim(b.season_txt) AS INTEGER), b.file_season) AS season,
       CASE b.layout
           WHEN 'C' THEN try_strptime(trim(b.date_txt), '%d.%m.%Y %H:%M')
           WHEN 'D' THEN try_strptime(trim(b.date_txt), '%d.%m.%Y %H:%M')
           WHEN 'E' THEN try_strptime(trim(b.date_txt), '%b %d %Y %I:%M %p')
           WHEN 'F' THEN try_strptime(trim(b.date_txt), '%d %B %Y')
           WHEN 'G' THEN try_strptime(trim(b.date_txt), '%d.%m.%Y')
       END AS kickoff,
       COALESCE(ha.team, trim(b.home_txt)) AS home_team,
       COALESCE(aa.team, trim(b.away_txt)) AS away_team,
       TRY_CAST(trim(b.hs) AS INTEGER) AS home_score,
       TRY_CAST(trim(b.as_) AS INTEGER) AS away_score,
       TRY_CAST(trim(b.h1) AS INTEGER) AS home_1h,
       TRY_CAST(trim(b.a1) AS INTEGER) AS away_1h,
       TRY_CAST(trim(b.h2) AS INTEGER) AS home_2h,
       TRY_CAST(trim(b.a2) AS INTEGER) AS away_2h,
       TRY_CAST(trim(b.haet) AS INTEGER) AS home_aet,
       TRY_CAST(trim(b.aaet) AS INTEGER) AS away_aet,
       CASE WHEN b.layout = 'D' THEN COALESCE(trim(b.aet_txt) = 'AET', false) END AS aet,
       b.venue
FROM bound b
LEFT JOIN aliases ha ON ha.competition = b.competition AND ha.alias_key = lower(trim(b.home_txt))
LEFT JOIN aliases aa ON aa.competition = b.competition AND aa.alias_key = lower(trim(b.away_txt))
