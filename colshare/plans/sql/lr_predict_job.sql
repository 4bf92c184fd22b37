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
, w AS (SELECT feature, weight FROM lr_models WHERE model_id = 'lr-member-risk-v1'),
z AS (SELECT id, label, (SELECT weight FROM w WHERE feature = '_intercept')
   + (SELECT weight FROM w WHERE feature = 'age') * age + (SELECT weight FROM w WHERE feature = 'income') * income
   + (SELECT weight FROM w WHERE feature = 'f0') * f0 + (SELECT weight FROM w WHERE feature = 'education_years') * education_years
   + (SELECT weight FROM w WHERE feature = 'work_years') * work_years + (SELECT weight FROM w WHERE feature = 'f6') * f6 AS z
  FROM m WHERE age IS NOT NULL AND income IS NOT NULL AND f0 IS NOT NULL AND education_years IS NOT NULL
    AND work_years IS NOT NULL AND f6 IS NOT NULL),
p AS (SELECT id, label, least(greatest(0.5 + z / 4, 0), 1) AS probability FROM z)
SELECT id, label, probability, CAST(probability >= 0.5 AS INTEGER) AS prediction FROM p
