-- P(X - Y = k) for k in -60..60 per match, X negative binomial with size 6 and the
-- match's expected points of side A, Y with size 4 and side B's; sums run far into
-- both tails.
WITH m AS (
  SELECT match_id, max(expected_a) AS mu1, max(expected_b) AS mu2 FROM live_states GROUP BY 1
), lim AS (
  SELECT match_id, mu1, mu2,
         CAST(ceil(mu1 + 40 * sqrt(mu1 + mu1 * mu1 / 6) + 100) AS INTEGER) AS k1,
         CAST(ceil(mu2 + 40 * sqrt(mu2 + mu2 * mu2 / 4) + 100) AS INTEGER) AS k2
  FROM m
), px AS (
  SELECT match_id, k,
         exp(lgamma(k + 6) - lgamma(6) - lgamma(k + 1) + 6 * ln(6 / (6 + mu1)) + k * ln(mu1 / (6 + mu1))) AS p
  FROM lim, range(0, 3000) r(k) WHERE k <= k1 AND mu1 > 0
  UNION ALL
  SELECT match_id, 0, 1.0 FROM lim WHERE mu1 = 0
), py AS (
  SELECT match_id, k,
         exp(lgamma(k + 4) - lgamma(4) - lgamma(k + 1) + 4 * ln(4 / (4 + mu2)) + k * ln(mu2 / (4 + mu2))) AS p
  FROM lim, range(0, 3000) r(k) WHERE k <= k2 AND mu2 > 0
  UNION ALL
  SELECT match_id, 0, 1.0 FROM lim WHERE mu2 = 0
), sums AS (
  SELECT px.match_id, px.k - py.k AS margin, sum(px.p * py.p) AS p
  FROM px JOIN py ON px.match_id = py.match_id AND px.k - py.k BETWEEN -60 AND 60
  GROUP BY 1, 2
), grid AS (
  SELECT match_id, CAST(g.margin AS INTEGER) AS margin FROM m, range(-60, 61) g(margin)
)
SELECT grid.match_id, grid.margin, COALESCE(sums.p, 0.0) AS p
FROM grid LEFT JOIN sums ON sums.match_id = grid.match_id AND sums.margin = grid.margin
