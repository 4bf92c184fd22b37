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
, w AS (SELECT CASE model_id WHEN 'lr-member-risk-v2' THEN 1 ELSE 2 END AS request, sig_type, feature, weight
  FROM lr_models WHERE model_id IN ('lr-member-risk-v1', 'lr-member-risk-v2')),
x AS (SELECT m.id, u.feature, u.value FROM m,
  LATERAL (SELECT unnest(['_intercept', 'age', 'income', 'f0', 'f1', 'f2', 'education_years', 'work_years', 'f6', 'f7']) AS feature,
                  unnest([1, age, income, f0, f1, f2, education_years, work_years, f6, f7]) AS value) u),
n AS (SELECT request, count(*) AS features FROM w GROUP BY request),
z AS (SELECT request, any_value(sig_type) AS sig_type, id, sum(weight * value) AS z
  FROM x JOIN w USING (feature) JOIN n USING (request) GROUP BY request, id HAVING count(value) = any_value(features)),
p AS (SELECT request, id, CASE sig_type WHEN 'real' THEN 1 / (1 + exp(-z)) ELSE least(greatest(0.5 + z / 4, 0), 1) END AS probability FROM z)
SELECT request, CASE request WHEN 1 THEN 'party_b' ELSE 'party_a' END AS receiver, id, probability, CAST(probability >= 0.5 AS INTEGER) AS prediction FROM p
