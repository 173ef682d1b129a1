-- Rule breaks of the league feed per (competition, rule) with the smallest file:line.
WITH tagged AS (
  SELECT competition, source_file || ':' || CAST(line_no AS VARCHAR) AS loc, *
  FROM league_feed
), rules AS (
  SELECT competition, 'bad_result' AS rule, loc FROM tagged
    WHERE result IS NOT NULL AND NOT regexp_matches(trim(result), '^(\d+) - (\d+)$')
  UNION ALL SELECT competition, 'bad_kickoff', loc FROM tagged
    WHERE kickoff IS NOT NULL AND try_strptime(kickoff, '%d/%m/%Y %H:%M') IS NULL
  UNION ALL SELECT competition, 'null_kickoff', loc FROM tagged WHERE kickoff IS NULL
  UNION ALL SELECT competition, 'placeholder_team', loc FROM tagged
    WHERE home_team = 'To be announced' OR away_team = 'To be announced'
  UNION ALL SELECT competition, 'same_team', loc FROM tagged
    WHERE lower(trim(home_team)) = lower(trim(away_team))
), per_rule AS (
  SELECT competition, rule, count(*) AS n, min(loc) AS example FROM rules GROUP BY 1, 2
), groups AS (
  SELECT competition, min(source_file || ':' || CAST(line_no AS VARCHAR)) AS loc, count(*) AS k
  FROM league_feed
  GROUP BY competition, season, source_file, line_no, loaded_at, match_number, round_number,
           kickoff, location, home_team, away_team, result
  HAVING count(*) > 1
)
SELECT competition, rule, n, example FROM per_rule
UNION ALL
SELECT competition, 'repeated_row', sum(k - 1), min(loc) FROM groups GROUP BY competition
