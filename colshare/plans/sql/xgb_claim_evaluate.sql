WITH RECURSIVE a0 AS (SELECT DISTINCT * FROM party_a_features),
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
, n AS (SELECT * FROM tree_nodes WHERE model_id = 'xgb-claim-amount-v1'),
walk(id, tree, node, w, done) AS (
  SELECT m.id, t.tree, 0, CAST(0.0 AS DOUBLE), false FROM m, (SELECT DISTINCT tree FROM n) t
  UNION ALL
  SELECT w.id, w.tree,
         CASE WHEN n.feature IS NULL THEN w.node
              WHEN n.threshold IS NULL OR x.v IS NULL THEN CASE WHEN n.default_left THEN 2 * w.node + 1 ELSE 2 * w.node + 2 END
              WHEN x.v < n.threshold THEN 2 * w.node + 1 ELSE 2 * w.node + 2 END,
         CASE WHEN n.feature IS NULL THEN coalesce(n.leaf_weight, CAST(0.0 AS DOUBLE)) ELSE CAST(0.0 AS DOUBLE) END,
         n.feature IS NULL
  FROM walk w JOIN n ON n.tree = w.tree AND n.node = w.node JOIN m ON m.id = w.id,
       LATERAL (SELECT CASE n.feature WHEN 'age' THEN CAST(m.age AS DOUBLE) WHEN 'income' THEN CAST(m.income AS DOUBLE) WHEN 'f0' THEN CAST(m.f0 AS DOUBLE) WHEN 'f1' THEN CAST(m.f1 AS DOUBLE) WHEN 'f2' THEN CAST(m.f2 AS DOUBLE) WHEN 'education_years' THEN CAST(m.education_years AS DOUBLE) WHEN 'work_years' THEN CAST(m.work_years AS DOUBLE) WHEN 'f6' THEN CAST(m.f6 AS DOUBLE) WHEN 'f7' THEN CAST(m.f7 AS DOUBLE) WHEN 'claim_amount' THEN CAST(m.claim_amount AS DOUBLE) END AS v) x
  WHERE NOT w.done),
margin AS (SELECT id, (SELECT any_value(base_score) FROM n) + sum(w ORDER BY tree) AS margin FROM walk WHERE done GROUP BY id)
, e AS (SELECT claim_amount AS y, margin AS p, claim_amount - margin AS e FROM margin JOIN m USING (id) WHERE claim_amount IS NOT NULL)
SELECT count(*) AS rows, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       avg(CASE WHEN y <> 0 THEN abs(e / y) END) AS mape,
       1 - avg(e * e) / nullif(var_pop(y), 0) AS r2_score, 1 - var_pop(e) / nullif(var_pop(y), 0) AS explained_variance
FROM e
