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
,
cols AS (
SELECT 'uid' AS "column", 'string' AS dtype, count(*) AS total_count, count(uid) AS count, count(*) - count(uid) AS null_count, (count(*) - count(uid)) / count(*) AS null_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM m
UNION ALL SELECT 'month' AS "column", 'string' AS dtype, count(*) AS total_count, count(month) AS count, count(*) - count(month) AS null_count, (count(*) - count(month)) / count(*) AS null_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM m
UNION ALL SELECT 'age' AS "column", 'bigint' AS dtype, count(*) AS total_count, count(age) AS count, count(*) - count(age) AS null_count, (count(*) - count(age)) / count(*) AS null_ratio, min(age)::DOUBLE, max(age)::DOUBLE, avg(age), var_samp(age), stddev_samp(age), CASE WHEN var_pop(age) > 0 THEN skewness(age) END, CASE WHEN var_pop(age) > 0 THEN kurtosis(age) END, quantile_cont(age, 0.25), quantile_cont(age, 0.5), quantile_cont(age, 0.75) FROM m
UNION ALL SELECT 'income' AS "column", 'bigint' AS dtype, count(*) AS total_count, count(income) AS count, count(*) - count(income) AS null_count, (count(*) - count(income)) / count(*) AS null_ratio, min(income)::DOUBLE, max(income)::DOUBLE, avg(income), var_samp(income), stddev_samp(income), CASE WHEN var_pop(income) > 0 THEN skewness(income) END, CASE WHEN var_pop(income) > 0 THEN kurtosis(income) END, quantile_cont(income, 0.25), quantile_cont(income, 0.5), quantile_cont(income, 0.75) FROM m
UNION ALL SELECT 'gender' AS "column", 'string' AS dtype, count(*) AS total_count, count(gender) AS count, count(*) - count(gender) AS null_count, (count(*) - count(gender)) / count(*) AS null_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM m
UNION ALL SELECT 'city' AS "column", 'string' AS dtype, count(*) AS total_count, count(city) AS count, count(*) - count(city) AS null_count, (count(*) - count(city)) / count(*) AS null_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM m
UNION ALL SELECT 'f0' AS "column", 'double' AS dtype, count(*) AS total_count, count(f0) AS count, count(*) - count(f0) AS null_count, (count(*) - count(f0)) / count(*) AS null_ratio, min(f0)::DOUBLE, max(f0)::DOUBLE, avg(f0), var_samp(f0), stddev_samp(f0), CASE WHEN var_pop(f0) > 0 THEN skewness(f0) END, CASE WHEN var_pop(f0) > 0 THEN kurtosis(f0) END, quantile_cont(f0, 0.25), quantile_cont(f0, 0.5), quantile_cont(f0, 0.75) FROM m
UNION ALL SELECT 'f1' AS "column", 'double' AS dtype, count(*) AS total_count, count(f1) AS count, count(*) - count(f1) AS null_count, (count(*) - count(f1)) / count(*) AS null_ratio, min(f1)::DOUBLE, max(f1)::DOUBLE, avg(f1), var_samp(f1), stddev_samp(f1), CASE WHEN var_pop(f1) > 0 THEN skewness(f1) END, CASE WHEN var_pop(f1) > 0 THEN kurtosis(f1) END, quantile_cont(f1, 0.25), quantile_cont(f1, 0.5), quantile_cont(f1, 0.75) FROM m
UNION ALL SELECT 'f2' AS "column", 'double' AS dtype, count(*) AS total_count, count(f2) AS count, count(*) - count(f2) AS null_count, (count(*) - count(f2)) / count(*) AS null_ratio, min(f2)::DOUBLE, max(f2)::DOUBLE, avg(f2), var_samp(f2), stddev_samp(f2), CASE WHEN var_pop(f2) > 0 THEN skewness(f2) END, CASE WHEN var_pop(f2) > 0 THEN kurtosis(f2) END, quantile_cont(f2, 0.25), quantile_cont(f2, 0.5), quantile_cont(f2, 0.75) FROM m
UNION ALL SELECT 'education_years' AS "column", 'bigint' AS dtype, count(*) AS total_count, count(education_years) AS count, count(*) - count(education_years) AS null_count, (count(*) - count(education_years)) / count(*) AS null_ratio, min(education_years)::DOUBLE, max(education_years)::DOUBLE, avg(education_years), var_samp(education_years), stddev_samp(education_years), CASE WHEN var_pop(education_years) > 0 THEN skewness(education_years) END, CASE WHEN var_pop(education_years) > 0 THEN kurtosis(education_years) END, quantile_cont(education_years, 0.25), quantile_cont(education_years, 0.5), quantile_cont(education_years, 0.75) FROM m
UNION ALL SELECT 'work_years' AS "column", 'bigint' AS dtype, count(*) AS total_count, count(work_years) AS count, count(*) - count(work_years) AS null_count, (count(*) - count(work_years)) / count(*) AS null_ratio, min(work_years)::DOUBLE, max(work_years)::DOUBLE, avg(work_years), var_samp(work_years), stddev_samp(work_years), CASE WHEN var_pop(work_years) > 0 THEN skewness(work_years) END, CASE WHEN var_pop(work_years) > 0 THEN kurtosis(work_years) END, quantile_cont(work_years, 0.25), quantile_cont(work_years, 0.5), quantile_cont(work_years, 0.75) FROM m
UNION ALL SELECT 'education' AS "column", 'string' AS dtype, count(*) AS total_count, count(education) AS count, count(*) - count(education) AS null_count, (count(*) - count(education)) / count(*) AS null_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM m
UNION ALL SELECT 'occupation' AS "column", 'string' AS dtype, count(*) AS total_count, count(occupation) AS count, count(*) - count(occupation) AS null_count, (count(*) - count(occupation)) / count(*) AS null_ratio, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM m
UNION ALL SELECT 'f6' AS "column", 'double' AS dtype, count(*) AS total_count, count(f6) AS count, count(*) - count(f6) AS null_count, (count(*) - count(f6)) / count(*) AS null_ratio, min(f6)::DOUBLE, max(f6)::DOUBLE, avg(f6), var_samp(f6), stddev_samp(f6), CASE WHEN var_pop(f6) > 0 THEN skewness(f6) END, CASE WHEN var_pop(f6) > 0 THEN kurtosis(f6) END, quantile_cont(f6, 0.25), quantile_cont(f6, 0.5), quantile_cont(f6, 0.75) FROM m
UNION ALL SELECT 'f7' AS "column", 'double' AS dtype, count(*) AS total_count, count(f7) AS count, count(*) - count(f7) AS null_count, (count(*) - count(f7)) / count(*) AS null_ratio, min(f7)::DOUBLE, max(f7)::DOUBLE, avg(f7), var_samp(f7), stddev_samp(f7), CASE WHEN var_pop(f7) > 0 THEN skewness(f7) END, CASE WHEN var_pop(f7) > 0 THEN kurtosis(f7) END, quantile_cont(f7, 0.25), quantile_cont(f7, 0.5), quantile_cont(f7, 0.75) FROM m
UNION ALL SELECT 'claim_amount' AS "column", 'double' AS dtype, count(*) AS total_count, count(claim_amount) AS count, count(*) - count(claim_amount) AS null_count, (count(*) - count(claim_amount)) / count(*) AS null_ratio, min(claim_amount)::DOUBLE, max(claim_amount)::DOUBLE, avg(claim_amount), var_samp(claim_amount), stddev_samp(claim_amount), CASE WHEN var_pop(claim_amount) > 0 THEN skewness(claim_amount) END, CASE WHEN var_pop(claim_amount) > 0 THEN kurtosis(claim_amount) END, quantile_cont(claim_amount, 0.25), quantile_cont(claim_amount, 0.5), quantile_cont(claim_amount, 0.75) FROM m
UNION ALL SELECT 'label' AS "column", 'bigint' AS dtype, count(*) AS total_count, count(label) AS count, count(*) - count(label) AS null_count, (count(*) - count(label)) / count(*) AS null_ratio, min(label)::DOUBLE, max(label)::DOUBLE, avg(label), var_samp(label), stddev_samp(label), CASE WHEN var_pop(label) > 0 THEN skewness(label) END, CASE WHEN var_pop(label) > 0 THEN kurtosis(label) END, quantile_cont(label, 0.25), quantile_cont(label, 0.5), quantile_cont(label, 0.75) FROM m)
SELECT * FROM cols
