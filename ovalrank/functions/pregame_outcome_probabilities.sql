-- Win, lose and tie of side A per match from Poisson means, by direct double sums.
WITH m AS (
  SELECT match_id, max(expected_a) AS mu1, max(expected_b) AS mu2 FROM live_states GROUP BY 1
), k AS (SELECT range AS k FROM range(0, 250)),
px AS (SELECT match_id, k, exp(k * ln(mu1) - mu1 - lgamma(k + 1)) AS p FROM m, k),
py AS (SELECT match_id, k, exp(k * ln(mu2) - mu2 - lgamma(k + 1)) AS p FROM m, k),
pairs AS (
  SELECT px.match_id, sum(CASE WHEN px.k > py.k THEN px.p * py.p ELSE 0 END) AS win,
         sum(CASE WHEN px.k < py.k THEN px.p * py.p ELSE 0 END) AS lose,
         sum(CASE WHEN px.k = py.k THEN px.p * py.p ELSE 0 END) AS tie
  FROM px JOIN py ON px.match_id = py.match_id AND TRUE
  GROUP BY 1
)
SELECT m.match_id, m.mu1, m.mu2, win, lose, tie FROM m JOIN pairs USING (match_id)
