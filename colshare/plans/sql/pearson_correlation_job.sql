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
, k AS (SELECT * FROM m WHERE age IS NOT NULL AND income IS NOT NULL AND f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND education_years IS NOT NULL AND work_years IS NOT NULL AND f6 IS NOT NULL AND f7 IS NOT NULL),
cells AS (
SELECT 'age' AS col_a, 'age' AS col_b, CASE WHEN stddev_pop(age) > 0 AND stddev_pop(age) > 0 AND count(*) > 1 THEN 1.0 END AS r FROM k
UNION ALL SELECT 'age' AS col_a, 'income' AS col_b, CASE WHEN stddev_pop(age) > 0 AND stddev_pop(income) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(age, income) / (stddev_pop(age) * stddev_pop(income)))) END AS r FROM k
UNION ALL SELECT 'age' AS col_a, 'f0' AS col_b, CASE WHEN stddev_pop(age) > 0 AND stddev_pop(f0) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(age, f0) / (stddev_pop(age) * stddev_pop(f0)))) END AS r FROM k
UNION ALL SELECT 'age' AS col_a, 'f1' AS col_b, CASE WHEN stddev_pop(age) > 0 AND stddev_pop(f1) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(age, f1) / (stddev_pop(age) * stddev_pop(f1)))) END AS r FROM k
UNION ALL SELECT 'age' AS col_a, 'f2' AS col_b, CASE WHEN stddev_pop(age) > 0 AND stddev_pop(f2) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(age, f2) / (stddev_pop(age) * stddev_pop(f2)))) END AS r FROM k
UNION ALL SELECT 'age' AS col_a, 'education_years' AS col_b, CASE WHEN stddev_pop(age) > 0 AND stddev_pop(education_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(age, education_years) / (stddev_pop(age) * stddev_pop(education_years)))) END AS r FROM k
UNION ALL SELECT 'age' AS col_a, 'work_years' AS col_b, CASE WHEN stddev_pop(age) > 0 AND stddev_pop(work_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(age, work_years) / (stddev_pop(age) * stddev_pop(work_years)))) END AS r FROM k
UNION ALL SELECT 'age' AS col_a, 'f6' AS col_b, CASE WHEN stddev_pop(age) > 0 AND stddev_pop(f6) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(age, f6) / (stddev_pop(age) * stddev_pop(f6)))) END AS r FROM k
UNION ALL SELECT 'age' AS col_a, 'f7' AS col_b, CASE WHEN stddev_pop(age) > 0 AND stddev_pop(f7) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(age, f7) / (stddev_pop(age) * stddev_pop(f7)))) END AS r FROM k
UNION ALL SELECT 'income' AS col_a, 'age' AS col_b, CASE WHEN stddev_pop(income) > 0 AND stddev_pop(age) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(income, age) / (stddev_pop(income) * stddev_pop(age)))) END AS r FROM k
UNION ALL SELECT 'income' AS col_a, 'income' AS col_b, CASE WHEN stddev_pop(income) > 0 AND stddev_pop(income) > 0 AND count(*) > 1 THEN 1.0 END AS r FROM k
UNION ALL SELECT 'income' AS col_a, 'f0' AS col_b, CASE WHEN stddev_pop(income) > 0 AND stddev_pop(f0) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(income, f0) / (stddev_pop(income) * stddev_pop(f0)))) END AS r FROM k
UNION ALL SELECT 'income' AS col_a, 'f1' AS col_b, CASE WHEN stddev_pop(income) > 0 AND stddev_pop(f1) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(income, f1) / (stddev_pop(income) * stddev_pop(f1)))) END AS r FROM k
UNION ALL SELECT 'income' AS col_a, 'f2' AS col_b, CASE WHEN stddev_pop(income) > 0 AND stddev_pop(f2) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(income, f2) / (stddev_pop(income) * stddev_pop(f2)))) END AS r FROM k
UNION ALL SELECT 'income' AS col_a, 'education_years' AS col_b, CASE WHEN stddev_pop(income) > 0 AND stddev_pop(education_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(income, education_years) / (stddev_pop(income) * stddev_pop(education_years)))) END AS r FROM k
UNION ALL SELECT 'income' AS col_a, 'work_years' AS col_b, CASE WHEN stddev_pop(income) > 0 AND stddev_pop(work_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(income, work_years) / (stddev_pop(income) * stddev_pop(work_years)))) END AS r FROM k
UNION ALL SELECT 'income' AS col_a, 'f6' AS col_b, CASE WHEN stddev_pop(income) > 0 AND stddev_pop(f6) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(income, f6) / (stddev_pop(income) * stddev_pop(f6)))) END AS r FROM k
UNION ALL SELECT 'income' AS col_a, 'f7' AS col_b, CASE WHEN stddev_pop(income) > 0 AND stddev_pop(f7) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(income, f7) / (stddev_pop(income) * stddev_pop(f7)))) END AS r FROM k
UNION ALL SELECT 'f0' AS col_a, 'age' AS col_b, CASE WHEN stddev_pop(f0) > 0 AND stddev_pop(age) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f0, age) / (stddev_pop(f0) * stddev_pop(age)))) END AS r FROM k
UNION ALL SELECT 'f0' AS col_a, 'income' AS col_b, CASE WHEN stddev_pop(f0) > 0 AND stddev_pop(income) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f0, income) / (stddev_pop(f0) * stddev_pop(income)))) END AS r FROM k
UNION ALL SELECT 'f0' AS col_a, 'f0' AS col_b, CASE WHEN stddev_pop(f0) > 0 AND stddev_pop(f0) > 0 AND count(*) > 1 THEN 1.0 END AS r FROM k
UNION ALL SELECT 'f0' AS col_a, 'f1' AS col_b, CASE WHEN stddev_pop(f0) > 0 AND stddev_pop(f1) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f0, f1) / (stddev_pop(f0) * stddev_pop(f1)))) END AS r FROM k
UNION ALL SELECT 'f0' AS col_a, 'f2' AS col_b, CASE WHEN stddev_pop(f0) > 0 AND stddev_pop(f2) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f0, f2) / (stddev_pop(f0) * stddev_pop(f2)))) END AS r FROM k
UNION ALL SELECT 'f0' AS col_a, 'education_years' AS col_b, CASE WHEN stddev_pop(f0) > 0 AND stddev_pop(education_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f0, education_years) / (stddev_pop(f0) * stddev_pop(education_years)))) END AS r FROM k
UNION ALL SELECT 'f0' AS col_a, 'work_years' AS col_b, CASE WHEN stddev_pop(f0) > 0 AND stddev_pop(work_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f0, work_years) / (stddev_pop(f0) * stddev_pop(work_years)))) END AS r FROM k
UNION ALL SELECT 'f0' AS col_a, 'f6' AS col_b, CASE WHEN stddev_pop(f0) > 0 AND stddev_pop(f6) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f0, f6) / (stddev_pop(f0) * stddev_pop(f6)))) END AS r FROM k
UNION ALL SELECT 'f0' AS col_a, 'f7' AS col_b, CASE WHEN stddev_pop(f0) > 0 AND stddev_pop(f7) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f0, f7) / (stddev_pop(f0) * stddev_pop(f7)))) END AS r FROM k
UNION ALL SELECT 'f1' AS col_a, 'age' AS col_b, CASE WHEN stddev_pop(f1) > 0 AND stddev_pop(age) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f1, age) / (stddev_pop(f1) * stddev_pop(age)))) END AS r FROM k
UNION ALL SELECT 'f1' AS col_a, 'income' AS col_b, CASE WHEN stddev_pop(f1) > 0 AND stddev_pop(income) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f1, income) / (stddev_pop(f1) * stddev_pop(income)))) END AS r FROM k
UNION ALL SELECT 'f1' AS col_a, 'f0' AS col_b, CASE WHEN stddev_pop(f1) > 0 AND stddev_pop(f0) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f1, f0) / (stddev_pop(f1) * stddev_pop(f0)))) END AS r FROM k
UNION ALL SELECT 'f1' AS col_a, 'f1' AS col_b, CASE WHEN stddev_pop(f1) > 0 AND stddev_pop(f1) > 0 AND count(*) > 1 THEN 1.0 END AS r FROM k
UNION ALL SELECT 'f1' AS col_a, 'f2' AS col_b, CASE WHEN stddev_pop(f1) > 0 AND stddev_pop(f2) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f1, f2) / (stddev_pop(f1) * stddev_pop(f2)))) END AS r FROM k
UNION ALL SELECT 'f1' AS col_a, 'education_years' AS col_b, CASE WHEN stddev_pop(f1) > 0 AND stddev_pop(education_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f1, education_years) / (stddev_pop(f1) * stddev_pop(education_years)))) END AS r FROM k
UNION ALL SELECT 'f1' AS col_a, 'work_years' AS col_b, CASE WHEN stddev_pop(f1) > 0 AND stddev_pop(work_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f1, work_years) / (stddev_pop(f1) * stddev_pop(work_years)))) END AS r FROM k
UNION ALL SELECT 'f1' AS col_a, 'f6' AS col_b, CASE WHEN stddev_pop(f1) > 0 AND stddev_pop(f6) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f1, f6) / (stddev_pop(f1) * stddev_pop(f6)))) END AS r FROM k
UNION ALL SELECT 'f1' AS col_a, 'f7' AS col_b, CASE WHEN stddev_pop(f1) > 0 AND stddev_pop(f7) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f1, f7) / (stddev_pop(f1) * stddev_pop(f7)))) END AS r FROM k
UNION ALL SELECT 'f2' AS col_a, 'age' AS col_b, CASE WHEN stddev_pop(f2) > 0 AND stddev_pop(age) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f2, age) / (stddev_pop(f2) * stddev_pop(age)))) END AS r FROM k
UNION ALL SELECT 'f2' AS col_a, 'income' AS col_b, CASE WHEN stddev_pop(f2) > 0 AND stddev_pop(income) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f2, income) / (stddev_pop(f2) * stddev_pop(income)))) END AS r FROM k
UNION ALL SELECT 'f2' AS col_a, 'f0' AS col_b, CASE WHEN stddev_pop(f2) > 0 AND stddev_pop(f0) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f2, f0) / (stddev_pop(f2) * stddev_pop(f0)))) END AS r FROM k
UNION ALL SELECT 'f2' AS col_a, 'f1' AS col_b, CASE WHEN stddev_pop(f2) > 0 AND stddev_pop(f1) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f2, f1) / (stddev_pop(f2) * stddev_pop(f1)))) END AS r FROM k
UNION ALL SELECT 'f2' AS col_a, 'f2' AS col_b, CASE WHEN stddev_pop(f2) > 0 AND stddev_pop(f2) > 0 AND count(*) > 1 THEN 1.0 END AS r FROM k
UNION ALL SELECT 'f2' AS col_a, 'education_years' AS col_b, CASE WHEN stddev_pop(f2) > 0 AND stddev_pop(education_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f2, education_years) / (stddev_pop(f2) * stddev_pop(education_years)))) END AS r FROM k
UNION ALL SELECT 'f2' AS col_a, 'work_years' AS col_b, CASE WHEN stddev_pop(f2) > 0 AND stddev_pop(work_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f2, work_years) / (stddev_pop(f2) * stddev_pop(work_years)))) END AS r FROM k
UNION ALL SELECT 'f2' AS col_a, 'f6' AS col_b, CASE WHEN stddev_pop(f2) > 0 AND stddev_pop(f6) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f2, f6) / (stddev_pop(f2) * stddev_pop(f6)))) END AS r FROM k
UNION ALL SELECT 'f2' AS col_a, 'f7' AS col_b, CASE WHEN stddev_pop(f2) > 0 AND stddev_pop(f7) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f2, f7) / (stddev_pop(f2) * stddev_pop(f7)))) END AS r FROM k
UNION ALL SELECT 'education_years' AS col_a, 'age' AS col_b, CASE WHEN stddev_pop(education_years) > 0 AND stddev_pop(age) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(education_years, age) / (stddev_pop(education_years) * stddev_pop(age)))) END AS r FROM k
UNION ALL SELECT 'education_years' AS col_a, 'income' AS col_b, CASE WHEN stddev_pop(education_years) > 0 AND stddev_pop(income) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(education_years, income) / (stddev_pop(education_years) * stddev_pop(income)))) END AS r FROM k
UNION ALL SELECT 'education_years' AS col_a, 'f0' AS col_b, CASE WHEN stddev_pop(education_years) > 0 AND stddev_pop(f0) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(education_years, f0) / (stddev_pop(education_years) * stddev_pop(f0)))) END AS r FROM k
UNION ALL SELECT 'education_years' AS col_a, 'f1' AS col_b, CASE WHEN stddev_pop(education_years) > 0 AND stddev_pop(f1) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(education_years, f1) / (stddev_pop(education_years) * stddev_pop(f1)))) END AS r FROM k
UNION ALL SELECT 'education_years' AS col_a, 'f2' AS col_b, CASE WHEN stddev_pop(education_years) > 0 AND stddev_pop(f2) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(education_years, f2) / (stddev_pop(education_years) * stddev_pop(f2)))) END AS r FROM k
UNION ALL SELECT 'education_years' AS col_a, 'education_years' AS col_b, CASE WHEN stddev_pop(education_years) > 0 AND stddev_pop(education_years) > 0 AND count(*) > 1 THEN 1.0 END AS r FROM k
UNION ALL SELECT 'education_years' AS col_a, 'work_years' AS col_b, CASE WHEN stddev_pop(education_years) > 0 AND stddev_pop(work_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(education_years, work_years) / (stddev_pop(education_years) * stddev_pop(work_years)))) END AS r FROM k
UNION ALL SELECT 'education_years' AS col_a, 'f6' AS col_b, CASE WHEN stddev_pop(education_years) > 0 AND stddev_pop(f6) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(education_years, f6) / (stddev_pop(education_years) * stddev_pop(f6)))) END AS r FROM k
UNION ALL SELECT 'education_years' AS col_a, 'f7' AS col_b, CASE WHEN stddev_pop(education_years) > 0 AND stddev_pop(f7) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(education_years, f7) / (stddev_pop(education_years) * stddev_pop(f7)))) END AS r FROM k
UNION ALL SELECT 'work_years' AS col_a, 'age' AS col_b, CASE WHEN stddev_pop(work_years) > 0 AND stddev_pop(age) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(work_years, age) / (stddev_pop(work_years) * stddev_pop(age)))) END AS r FROM k
UNION ALL SELECT 'work_years' AS col_a, 'income' AS col_b, CASE WHEN stddev_pop(work_years) > 0 AND stddev_pop(income) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(work_years, income) / (stddev_pop(work_years) * stddev_pop(income)))) END AS r FROM k
UNION ALL SELECT 'work_years' AS col_a, 'f0' AS col_b, CASE WHEN stddev_pop(work_years) > 0 AND stddev_pop(f0) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(work_years, f0) / (stddev_pop(work_years) * stddev_pop(f0)))) END AS r FROM k
UNION ALL SELECT 'work_years' AS col_a, 'f1' AS col_b, CASE WHEN stddev_pop(work_years) > 0 AND stddev_pop(f1) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(work_years, f1) / (stddev_pop(work_years) * stddev_pop(f1)))) END AS r FROM k
UNION ALL SELECT 'work_years' AS col_a, 'f2' AS col_b, CASE WHEN stddev_pop(work_years) > 0 AND stddev_pop(f2) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(work_years, f2) / (stddev_pop(work_years) * stddev_pop(f2)))) END AS r FROM k
UNION ALL SELECT 'work_years' AS col_a, 'education_years' AS col_b, CASE WHEN stddev_pop(work_years) > 0 AND stddev_pop(education_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(work_years, education_years) / (stddev_pop(work_years) * stddev_pop(education_years)))) END AS r FROM k
UNION ALL SELECT 'work_years' AS col_a, 'work_years' AS col_b, CASE WHEN stddev_pop(work_years) > 0 AND stddev_pop(work_years) > 0 AND count(*) > 1 THEN 1.0 END AS r FROM k
UNION ALL SELECT 'work_years' AS col_a, 'f6' AS col_b, CASE WHEN stddev_pop(work_years) > 0 AND stddev_pop(f6) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(work_years, f6) / (stddev_pop(work_years) * stddev_pop(f6)))) END AS r FROM k
UNION ALL SELECT 'work_years' AS col_a, 'f7' AS col_b, CASE WHEN stddev_pop(work_years) > 0 AND stddev_pop(f7) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(work_years, f7) / (stddev_pop(work_years) * stddev_pop(f7)))) END AS r FROM k
UNION ALL SELECT 'f6' AS col_a, 'age' AS col_b, CASE WHEN stddev_pop(f6) > 0 AND stddev_pop(age) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f6, age) / (stddev_pop(f6) * stddev_pop(age)))) END AS r FROM k
UNION ALL SELECT 'f6' AS col_a, 'income' AS col_b, CASE WHEN stddev_pop(f6) > 0 AND stddev_pop(income) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f6, income) / (stddev_pop(f6) * stddev_pop(income)))) END AS r FROM k
UNION ALL SELECT 'f6' AS col_a, 'f0' AS col_b, CASE WHEN stddev_pop(f6) > 0 AND stddev_pop(f0) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f6, f0) / (stddev_pop(f6) * stddev_pop(f0)))) END AS r FROM k
UNION ALL SELECT 'f6' AS col_a, 'f1' AS col_b, CASE WHEN stddev_pop(f6) > 0 AND stddev_pop(f1) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f6, f1) / (stddev_pop(f6) * stddev_pop(f1)))) END AS r FROM k
UNION ALL SELECT 'f6' AS col_a, 'f2' AS col_b, CASE WHEN stddev_pop(f6) > 0 AND stddev_pop(f2) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f6, f2) / (stddev_pop(f6) * stddev_pop(f2)))) END AS r FROM k
UNION ALL SELECT 'f6' AS col_a, 'education_years' AS col_b, CASE WHEN stddev_pop(f6) > 0 AND stddev_pop(education_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f6, education_years) / (stddev_pop(f6) * stddev_pop(education_years)))) END AS r FROM k
UNION ALL SELECT 'f6' AS col_a, 'work_years' AS col_b, CASE WHEN stddev_pop(f6) > 0 AND stddev_pop(work_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f6, work_years) / (stddev_pop(f6) * stddev_pop(work_years)))) END AS r FROM k
UNION ALL SELECT 'f6' AS col_a, 'f6' AS col_b, CASE WHEN stddev_pop(f6) > 0 AND stddev_pop(f6) > 0 AND count(*) > 1 THEN 1.0 END AS r FROM k
UNION ALL SELECT 'f6' AS col_a, 'f7' AS col_b, CASE WHEN stddev_pop(f6) > 0 AND stddev_pop(f7) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f6, f7) / (stddev_pop(f6) * stddev_pop(f7)))) END AS r FROM k
UNION ALL SELECT 'f7' AS col_a, 'age' AS col_b, CASE WHEN stddev_pop(f7) > 0 AND stddev_pop(age) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f7, age) / (stddev_pop(f7) * stddev_pop(age)))) END AS r FROM k
UNION ALL SELECT 'f7' AS col_a, 'income' AS col_b, CASE WHEN stddev_pop(f7) > 0 AND stddev_pop(income) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f7, income) / (stddev_pop(f7) * stddev_pop(income)))) END AS r FROM k
UNION ALL SELECT 'f7' AS col_a, 'f0' AS col_b, CASE WHEN stddev_pop(f7) > 0 AND stddev_pop(f0) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f7, f0) / (stddev_pop(f7) * stddev_pop(f0)))) END AS r FROM k
UNION ALL SELECT 'f7' AS col_a, 'f1' AS col_b, CASE WHEN stddev_pop(f7) > 0 AND stddev_pop(f1) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f7, f1) / (stddev_pop(f7) * stddev_pop(f1)))) END AS r FROM k
UNION ALL SELECT 'f7' AS col_a, 'f2' AS col_b, CASE WHEN stddev_pop(f7) > 0 AND stddev_pop(f2) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f7, f2) / (stddev_pop(f7) * stddev_pop(f2)))) END AS r FROM k
UNION ALL SELECT 'f7' AS col_a, 'education_years' AS col_b, CASE WHEN stddev_pop(f7) > 0 AND stddev_pop(education_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f7, education_years) / (stddev_pop(f7) * stddev_pop(education_years)))) END AS r FROM k
UNION ALL SELECT 'f7' AS col_a, 'work_years' AS col_b, CASE WHEN stddev_pop(f7) > 0 AND stddev_pop(work_years) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f7, work_years) / (stddev_pop(f7) * stddev_pop(work_years)))) END AS r FROM k
UNION ALL SELECT 'f7' AS col_a, 'f6' AS col_b, CASE WHEN stddev_pop(f7) > 0 AND stddev_pop(f6) > 0 AND count(*) > 1 THEN greatest(-1.0, least(1.0, covar_pop(f7, f6) / (stddev_pop(f7) * stddev_pop(f6)))) END AS r FROM k
UNION ALL SELECT 'f7' AS col_a, 'f7' AS col_b, CASE WHEN stddev_pop(f7) > 0 AND stddev_pop(f7) > 0 AND count(*) > 1 THEN 1.0 END AS r FROM k)
SELECT * FROM cells
