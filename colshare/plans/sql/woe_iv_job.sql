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
, r AS (SELECT * FROM m WHERE label IN (0, 1)),
e AS (SELECT list_sort(list_distinct(quantile_cont(age, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e_age,
  list_sort(list_distinct(quantile_cont(income, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e_income,
  list_sort(list_distinct(quantile_cont(f0, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e_f0,
  list_sort(list_distinct(quantile_cont(f1, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e_f1,
  list_sort(list_distinct(quantile_cont(work_years, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e_work_years,
  list_sort(list_distinct(quantile_cont(f6, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e_f6,
  list_sort(list_distinct(quantile_cont(f7, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e_f7 FROM r),
c AS (SELECT 'age' AS "column", CASE WHEN age IS NULL THEN NULL WHEN len(e_age) < 2 THEN '0' ELSE CAST(len(list_filter(e_age[2:len(e_age) - 1], lambda x: x < age)) AS VARCHAR) END AS bin, label FROM r, e
  UNION ALL SELECT 'income' AS "column", CASE WHEN income IS NULL THEN NULL WHEN len(e_income) < 2 THEN '0' ELSE CAST(len(list_filter(e_income[2:len(e_income) - 1], lambda x: x < income)) AS VARCHAR) END AS bin, label FROM r, e
  UNION ALL SELECT 'f0' AS "column", CASE WHEN f0 IS NULL THEN NULL WHEN len(e_f0) < 2 THEN '0' ELSE CAST(len(list_filter(e_f0[2:len(e_f0) - 1], lambda x: x < f0)) AS VARCHAR) END AS bin, label FROM r, e
  UNION ALL SELECT 'f1' AS "column", CASE WHEN f1 IS NULL THEN NULL WHEN len(e_f1) < 2 THEN '0' ELSE CAST(len(list_filter(e_f1[2:len(e_f1) - 1], lambda x: x < f1)) AS VARCHAR) END AS bin, label FROM r, e
  UNION ALL SELECT 'work_years' AS "column", CASE WHEN work_years IS NULL THEN NULL WHEN len(e_work_years) < 2 THEN '0' ELSE CAST(len(list_filter(e_work_years[2:len(e_work_years) - 1], lambda x: x < work_years)) AS VARCHAR) END AS bin, label FROM r, e
  UNION ALL SELECT 'f6' AS "column", CASE WHEN f6 IS NULL THEN NULL WHEN len(e_f6) < 2 THEN '0' ELSE CAST(len(list_filter(e_f6[2:len(e_f6) - 1], lambda x: x < f6)) AS VARCHAR) END AS bin, label FROM r, e
  UNION ALL SELECT 'f7' AS "column", CASE WHEN f7 IS NULL THEN NULL WHEN len(e_f7) < 2 THEN '0' ELSE CAST(len(list_filter(e_f7[2:len(e_f7) - 1], lambda x: x < f7)) AS VARCHAR) END AS bin, label FROM r, e
  UNION ALL SELECT 'gender', gender, label FROM r
  UNION ALL SELECT 'education', education, label FROM r
  UNION ALL SELECT 'occupation', occupation, label FROM r),
t AS (SELECT nullif(count_if(label = 1), 0) AS ones, nullif(count_if(label = 0), 0) AS zeros FROM r),
g AS (SELECT "column", bin, count(*) AS rows, count_if(label = 1) AS positives FROM c GROUP BY ALL),
h AS (SELECT *, CASE WHEN positives = 0 OR positives = rows THEN 0.5 ELSE 0 END AS half FROM g),
s AS (SELECT "column", bin, rows, positives, (positives + half) / ones AS p, (rows - positives + half) / zeros AS n FROM h, t)
SELECT "column", bin, rows, positives, ln(p / n) AS woe, sum((p - n) * ln(p / n)) OVER (PARTITION BY "column") AS iv FROM s
