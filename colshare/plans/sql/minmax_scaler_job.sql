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
, s AS (SELECT min(age) AS lo_age, coalesce(nullif(max(age) - min(age), 0), 1) AS r_age, min(income) AS lo_income, coalesce(nullif(max(income) - min(income), 0), 1) AS r_income, min(f0) AS lo_f0, coalesce(nullif(max(f0) - min(f0), 0), 1) AS r_f0, min(f1) AS lo_f1, coalesce(nullif(max(f1) - min(f1), 0), 1) AS r_f1, min(f2) AS lo_f2, coalesce(nullif(max(f2) - min(f2), 0), 1) AS r_f2, min(education_years) AS lo_education_years, coalesce(nullif(max(education_years) - min(education_years), 0), 1) AS r_education_years, min(work_years) AS lo_work_years, coalesce(nullif(max(work_years) - min(work_years), 0), 1) AS r_work_years, min(f6) AS lo_f6, coalesce(nullif(max(f6) - min(f6), 0), 1) AS r_f6, min(f7) AS lo_f7, coalesce(nullif(max(f7) - min(f7), 0), 1) AS r_f7 FROM m)
SELECT id, (age - lo_age) / r_age AS age, (income - lo_income) / r_income AS income, (f0 - lo_f0) / r_f0 AS f0, (f1 - lo_f1) / r_f1 AS f1, (f2 - lo_f2) / r_f2 AS f2, (education_years - lo_education_years) / r_education_years AS education_years, (work_years - lo_work_years) / r_work_years AS work_years, (f6 - lo_f6) / r_f6 AS f6, (f7 - lo_f7) / r_f7 AS f7
FROM m, s
