WITH a0 AS (SELECT DISTINCT * FROM party_a_features),
a AS (SELECT * FROM a0 WHERE id IN (SELECT id FROM a0 GROUP BY id HAVING count(*) = 1)),
b0 AS (SELECT DISTINCT * FROM party_b_features),
b AS (SELECT * FROM b0 WHERE id IN (SELECT id FROM b0 GROUP BY id HAVING count(*) = 1)),
m AS (
  SELECT a.id, uid, month, age, income, gender, city,
         CASE WHEN isnan(f0) THEN NULL ELSE f0 END AS f0,
         CASE WHEN isnan(f1) THEN NULL ELSE f1 END AS f1,
         CASE WHEN isnan(f2) THEN NULL ELSE f2 END AS f2,
         education_years, work_years, education, occupation,
         CASE WHEN isnan(f6) THEN NULL ELSE f6 END AS f6,
         CASE WHEN isnan(f7) THEN NULL ELSE f7 END AS f7,
         CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS claim_amount,
         label
  FROM a JOIN b ON a.id = b.id)
, k AS (SELECT * FROM m WHERE f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND f6 IS NOT NULL AND f7 IS NOT NULL AND label IS NOT NULL),
v AS (
  SELECT 0 AS fi, 'f0' AS feature, f0 AS x, 0.5 - label AS g FROM k UNION ALL
  SELECT 1, 'f1', f1, 0.5 - label FROM k UNION ALL SELECT 2, 'f2', f2, 0.5 - label FROM k UNION ALL
  SELECT 3, 'f6', f6, 0.5 - label FROM k UNION ALL SELECT 4, 'f7', f7, 0.5 - label FROM k),
h AS (SELECT fi, feature, x, sum(g) AS gs, count(*) AS ns FROM v GROUP BY ALL),
c AS (SELECT *, sum(gs) OVER w - gs AS GL, sum(ns) OVER w - ns AS NL, row_number() OVER w AS rk,
             sum(gs) OVER (PARTITION BY fi) AS G, sum(ns) OVER (PARTITION BY fi) AS N
      FROM h WINDOW w AS (PARTITION BY fi ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT *, GL * GL / (0.25 * NL + 0.1) + (G - GL) * (G - GL) / (0.25 * (N - NL) + 0.1) - G * G / (0.25 * N + 0.1) AS gain
      FROM c WHERE rk > 1)
SELECT feature, x AS threshold, gain, -0.3 * GL / (0.25 * NL + 0.1) AS left_weight,
       -0.3 * (G - GL) / (0.25 * (N - NL) + 0.1) AS right_weight, NL AS left_rows, N - NL AS right_rows
FROM s ORDER BY round(gain, 9) DESC, fi, x LIMIT 1
