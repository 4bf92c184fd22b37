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
, w AS (SELECT feature, weight FROM lr_models WHERE model_id = 'lr-member-risk-v2'),
x AS (SELECT m.id, m.month, u.feature, u.value FROM m,
  LATERAL (SELECT unnest(['age', 'income', 'f0', 'f1', 'f2', 'education_years', 'work_years', 'f6', 'f7']) AS feature,
                  unnest([age, income, f0, f1, f2, education_years, work_years, f6, f7]) AS value) u),
z AS (SELECT id, any_value(month) AS month, sum(weight * value) + (SELECT weight FROM w WHERE feature = '_intercept') AS z
  FROM x JOIN w USING (feature) GROUP BY id HAVING count(value) = (SELECT count(*) - 1 FROM w)),
p AS (SELECT CASE WHEN month IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun') THEN 'base' ELSE month END AS month,
  1 / (1 + exp(-z)) AS probability FROM z WHERE month IS NOT NULL),
n AS (SELECT month, count(*) AS rows, avg(probability) AS mean_probability FROM p GROUP BY month),
s AS (SELECT n.month, b.band, greatest(coalesce(c.n, 0) / n.rows, CASE WHEN c.n IS NULL THEN 0.0001 ELSE 0 END) AS share
  FROM n CROSS JOIN (SELECT unnest(range(10)) AS band) b
  LEFT JOIN (SELECT month, least(floor(probability * 10), 9) AS band, count(*) AS n FROM p GROUP BY ALL) c ON c.month = n.month AND c.band = b.band)
SELECT n.month, n.rows, n.mean_probability, sum((s.share - b.share) * ln(s.share / b.share)) AS stability_index
FROM n JOIN s ON s.month = n.month LEFT JOIN s b ON b.month = 'base' AND b.band = s.band
WHERE n.month <> 'base' GROUP BY ALL
