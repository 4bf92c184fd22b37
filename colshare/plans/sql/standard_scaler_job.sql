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
, s AS (SELECT avg(age) AS m_age, coalesce(nullif(stddev_pop(age), 0), 1) AS s_age, avg(income) AS m_income, coalesce(nullif(stddev_pop(income), 0), 1) AS s_income, avg(f0) AS m_f0, coalesce(nullif(stddev_pop(f0), 0), 1) AS s_f0, avg(f1) AS m_f1, coalesce(nullif(stddev_pop(f1), 0), 1) AS s_f1, avg(f2) AS m_f2, coalesce(nullif(stddev_pop(f2), 0), 1) AS s_f2, avg(education_years) AS m_education_years, coalesce(nullif(stddev_pop(education_years), 0), 1) AS s_education_years, avg(work_years) AS m_work_years, coalesce(nullif(stddev_pop(work_years), 0), 1) AS s_work_years, avg(f6) AS m_f6, coalesce(nullif(stddev_pop(f6), 0), 1) AS s_f6, avg(f7) AS m_f7, coalesce(nullif(stddev_pop(f7), 0), 1) AS s_f7 FROM m)
SELECT id, (age - m_age) / s_age AS age, (income - m_income) / s_income AS income, (f0 - m_f0) / s_f0 AS f0, (f1 - m_f1) / s_f1 AS f1, (f2 - m_f2) / s_f2 AS f2, (education_years - m_education_years) / s_education_years AS education_years, (work_years - m_work_years) / s_work_years AS work_years, (f6 - m_f6) / s_f6 AS f6, (f7 - m_f7) / s_f7 AS f7
FROM m, s
