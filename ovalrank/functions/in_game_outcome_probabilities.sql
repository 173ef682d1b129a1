-- Win, lose and tie of side A for every distinct in-game score state: the remaining
-- points are independent Poissons with the pre-game means scaled by the fraction of
-- the game left, shifted by the current lead; sums run far into both tails.
WITH s AS (
  SELECT DISTINCT state_id, match_id, minute, points_a, points_b, expected_a, expected_b
  FROM live_states
), st AS (
  SELECT state_id, match_id,
         CASE WHEN minute IS NOT NULL THEN CAST(greatest(0, 80 - minute) AS DOUBLE) / 80 END AS ft,
         points_a - points_b AS up,
         expected_a, expected_b
  FROM s
), m AS (
  SELECT *, ft * expected_a AS mu1, ft * expected_b AS mu2,
         CAST(ceil(ft * expected_a + 12 * sqrt(ft * expected_a) + 15) AS INTEGER) AS k1,
         CAST(ceil(ft * expected_b + 12 * sqrt(ft * expected_b) + 15) AS INTEGER) AS k2
  FROM st WHERE ft IS NOT NULL
), px AS (
  SELECT state_id, k, CASE WHEN mu1 = 0 THEN CASE WHEN k = 0 THEN 1.0 ELSE 0.0 END
                           ELSE exp(k * ln(mu1) - mu1 - lgamma(k + 1)) END AS p
  FROM m, range(0, 400) r(k) WHERE k <= k1
), py AS (
  SELECT state_id, k, CASE WHEN mu2 = 0 THEN CASE WHEN k = 0 THEN 1.0 ELSE 0.0 END
                           ELSE exp(k * ln(mu2) - mu2 - lgamma(k + 1)) END AS p
  FROM m, range(0, 400) r(k) WHERE k <= k2
), sums AS (
  SELECT m.state_id,
         sum(CASE WHEN px.k - py.k + m.up >= 1 THEN px.p * py.p ELSE 0 END) AS win,
         sum(CASE WHEN px.k - py.k + m.up <= -1 THEN px.p * py.p ELSE 0 END) AS lose,
         sum(CASE WHEN px.k - py.k + m.up = 0 THEN px.p * py.p ELSE 0 END) AS tie
  FROM m JOIN px ON px.state_id = m.state_id JOIN py ON py.state_id = m.state_id
  GROUP BY 1
)
SELECT st.state_id, st.match_id, st.ft, st.up, sums.win, sums.lose, sums.tie
FROM st LEFT JOIN sums USING (state_id)
