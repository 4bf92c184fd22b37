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
, f AS (SELECT id, coalesce(CAST(income AS DOUBLE), avg(income) OVER ()) AS income, coalesce(CAST(f1 AS DOUBLE), avg(f1) OVER ()) AS f1, coalesce(CAST(work_years AS DOUBLE), avg(work_years) OVER ()) AS work_years, coalesce(CAST(f7 AS DOUBLE), avg(f7) OVER ()) AS f7 FROM m),
s AS (SELECT avg(income) AS m_income, coalesce(nullif(stddev_pop(income), 0), 1) AS s_income, avg(f1) AS m_f1, coalesce(nullif(stddev_pop(f1), 0), 1) AS s_f1, avg(work_years) AS m_work_years, coalesce(nullif(stddev_pop(work_years), 0), 1) AS s_work_years, avg(f7) AS m_f7, coalesce(nullif(stddev_pop(f7), 0), 1) AS s_f7 FROM f),
z AS (SELECT id, (income - m_income) / s_income AS income, (f1 - m_f1) / s_f1 AS f1, (work_years - m_work_years) / s_work_years AS work_years, (f7 - m_f7) / s_f7 AS f7 FROM f, s),
e AS (SELECT list_sort(list_distinct(quantile_cont(income, [0, 0.25, 0.5, 0.75, 1.0]))) AS e_income, list_sort(list_distinct(quantile_cont(f1, [0, 0.25, 0.5, 0.75, 1.0]))) AS e_f1, list_sort(list_distinct(quantile_cont(work_years, [0, 0.25, 0.5, 0.75, 1.0]))) AS e_work_years, list_sort(list_distinct(quantile_cont(f7, [0, 0.25, 0.5, 0.75, 1.0]))) AS e_f7 FROM z)
SELECT id, CASE WHEN income IS NULL OR len(e_income) < 2 THEN NULL ELSE CAST(len(list_filter(e_income[2:len(e_income) - 1], lambda x: x < income)) AS INTEGER) END AS income,
  CASE WHEN f1 IS NULL OR len(e_f1) < 2 THEN NULL ELSE CAST(len(list_filter(e_f1[2:len(e_f1) - 1], lambda x: x < f1)) AS INTEGER) END AS f1,
  CASE WHEN work_years IS NULL OR len(e_work_years) < 2 THEN NULL ELSE CAST(len(list_filter(e_work_years[2:len(e_work_years) - 1], lambda x: x < work_years)) AS INTEGER) END AS work_years,
  CASE WHEN f7 IS NULL OR len(e_f7) < 2 THEN NULL ELSE CAST(len(list_filter(e_f7[2:len(e_f7) - 1], lambda x: x < f7)) AS INTEGER) END AS f7
FROM z, e
