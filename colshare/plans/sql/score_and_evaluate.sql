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
z AS (SELECT label, (SELECT weight FROM w WHERE feature = '_intercept')
   + (SELECT weight FROM w WHERE feature = 'f0') * f0 + (SELECT weight FROM w WHERE feature = 'f1') * f1
   + (SELECT weight FROM w WHERE feature = 'f2') * f2 + (SELECT weight FROM w WHERE feature = 'f6') * f6
   + (SELECT weight FROM w WHERE feature = 'f7') * f7 AS z
  FROM m WHERE f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND f6 IS NOT NULL AND f7 IS NOT NULL),
sc AS (SELECT label, 1 / (1 + exp(-z)) AS s FROM z),
k AS (SELECT * FROM sc WHERE label IS NOT NULL),
h AS (SELECT s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM k GROUP BY s),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s) AS cp, sum(neg) OVER (ORDER BY s) AS cn FROM h),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
             count(*) FILTER (WHERE s >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE s >= 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE s < 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE s < 0.5 AND label = 1) AS fn,
             count(*) AS total FROM k)
SELECT (SELECT count(*) FROM sc) AS scored, total AS evaluated,
       (SELECT sum(pos * (cn - neg / 2.0)) FROM c) / (P * N) AS auc,
       (SELECT max(abs(cp / P - cn / N)) FROM c) AS ks,
       (tp + tn) / nullif(total, 0) AS accuracy, tp, fp, tn, fn
FROM t
