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
, q AS (SELECT quantile_cont(f0, [0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q_f0, quantile_cont(f7, [0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q_f7, quantile_cont(education_years, [0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q_education_years, quantile_cont(work_years, [0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q_work_years FROM m),
e AS (SELECT list_sort(list_distinct(q_f0)) AS e_f0, list_sort(list_distinct(q_f7)) AS e_f7, list_sort(list_distinct(q_education_years)) AS e_education_years, list_sort(list_distinct(q_work_years)) AS e_work_years FROM q)
SELECT id, CASE WHEN f0 IS NULL OR len(e_f0) < 2 THEN NULL ELSE CAST(len(list_filter(e_f0[2:len(e_f0) - 1], lambda x: x < f0)) AS INTEGER) END AS f0,
  CASE WHEN f7 IS NULL OR len(e_f7) < 2 THEN NULL ELSE CAST(len(list_filter(e_f7[2:len(e_f7) - 1], lambda x: x < f7)) AS INTEGER) END AS f7,
  CASE WHEN education_years IS NULL OR len(e_education_years) < 2 THEN NULL ELSE CAST(len(list_filter(e_education_years[2:len(e_education_years) - 1], lambda x: x < education_years)) AS INTEGER) END AS education_years,
  CASE WHEN work_years IS NULL OR len(e_work_years) < 2 THEN NULL ELSE CAST(len(list_filter(e_work_years[2:len(e_work_years) - 1], lambda x: x < work_years)) AS INTEGER) END AS work_years
FROM m, e
