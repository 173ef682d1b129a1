-- Two scoring rows per played league game inside the competition's result years.
WITH games AS (
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY competition, season, match_number
    ORDER BY loaded_at DESC, line_no DESC, round_number DESC NULLS LAST, kickoff DESC NULLS LAST,
             location DESC NULLS LAST, home_team DESC NULLS LAST, away_team DESC NULLS LAST,
             result DESC NULLS LAST) AS rn
  FROM league_feed
), snap AS (SELECT * FROM ranked WHERE rn = 1),
amap AS (
  SELECT competition, lower(trim(alias)) AS k, min(team) AS canonical
  FROM team_aliases GROUP BY 1, 2
)
SELECT
  s.competition || '/' || CAST(s.season AS VARCHAR) || '/' || s.match_number AS game_id,
  s.competition, s.season, s.match_number, s.round_number,
  COALESCE(try_strptime(s.kickoff, '%d/%m/%Y %H:%M'), try_strptime(s.kickoff, '%Y-%m-%d %H:%M')) AS kickoff,
  s.location,
  COALESCE(h.canonical, trim(s.home_team)) AS home_team,
  COALESCE(a.canonical, trim(s.away_team)) AS away_team,
  CASE WHEN regexp_matches(s.result, '^\s*(\d+)\s+-\s+(\d+)\s*$')
       THEN TRY_CAST(regexp_extract(s.result, '^\s*(\d+)\s+-\s+(\d+)\s*$', 1) AS INTEGER) END AS home_score,
  CASE WHEN regexp_matches(s.result, '^\s*(\d+)\s+-\s+(\d+)\s*$')
       THEN TRY_CAST(regexp_extract(s.result, '^\s*(\d+)\s+-\s+(\d+)\s*$', 2) AS INTEGER) END AS away_score,
  s.loaded_at
FROM snap s
LEFT JOIN amap h ON h.competition = s.competition AND h.k = lower(trim(s.home_team))
LEFT JOIN amap a ON a.competition = s.competition AND a.k = lower(trim(s.away_team))

),
played AS (
  SELECT g.*, CAST(COALESCE(year(g.kickoff), g.season) AS INTEGER) AS year,
         CAST(g.kickoff AS DATE) AS game_date
  FROM games g JOIN competitions c USING (competition)
  WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL
    AND g.home_team <> 'To be announced' AND g.away_team <> 'To be announced'
    AND COALESCE(year(g.kickoff), g.season) BETWEEN c.first_year AND c.last_year
    AND NOT (c.drop_nil_nil AND g.home_score = 0 AND g.away_score = 0)
)
SELECT competition, game_id, 'offense_home' AS field, year, game_date, home_team AS team,
       away_team AS opponent, home_score AS team_score, away_score AS opponent_score FROM played
UNION ALL
SELECT competition, game_id, 'defense_home', year, game_date, away_team, home_team,
       away_score, home_score FROM played
