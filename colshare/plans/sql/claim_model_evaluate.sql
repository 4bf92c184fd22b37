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
, w AS (SELECT feature, weight FROM lr_models WHERE model_id = 'lr-claim-amount-v1'),
k AS (SELECT claim_amount AS y, (SELECT weight FROM w WHERE feature = '_intercept')
   + (SELECT weight FROM w WHERE feature = 'f0') * f0 + (SELECT weight FROM w WHERE feature = 'f6') * f6
   + (SELECT weight FROM w WHERE feature = 'education_years') * education_years AS p
  FROM m WHERE f0 IS NOT NULL AND f6 IS NOT NULL AND education_years IS NOT NULL AND claim_amount IS NOT NULL),
e AS (SELECT y, p, y - p AS e FROM k)
SELECT count(*) AS rows, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       avg(CASE WHEN y <> 0 THEN abs(e / y) END) AS mape,
       1 - avg(e * e) / nullif(var_pop(y), 0) AS r2_score, 1 - var_pop(e) / nullif(var_pop(y), 0) AS explained_variance
FROM e
