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
, s AS (SELECT avg(income) AS m_income, stddev_pop(income) AS s_income, avg(f0) AS m_f0, stddev_pop(f0) AS s_f0, avg(work_years) AS m_work_years, stddev_pop(work_years) AS s_work_years, avg(f6) AS m_f6, stddev_pop(f6) AS s_f6 FROM m)
SELECT 'income' AS "column", count(income) AS count, any_value(m_income) AS raw_mean, any_value(s_income) AS raw_std, min((income - m_income) / coalesce(nullif(s_income, 0), 1)) AS scaled_min, max((income - m_income) / coalesce(nullif(s_income, 0), 1)) AS scaled_max, quantile_cont((income - m_income) / coalesce(nullif(s_income, 0), 1), 0.5) AS scaled_median FROM m, s
UNION ALL SELECT 'f0' AS "column", count(f0) AS count, any_value(m_f0) AS raw_mean, any_value(s_f0) AS raw_std, min((f0 - m_f0) / coalesce(nullif(s_f0, 0), 1)) AS scaled_min, max((f0 - m_f0) / coalesce(nullif(s_f0, 0), 1)) AS scaled_max, quantile_cont((f0 - m_f0) / coalesce(nullif(s_f0, 0), 1), 0.5) AS scaled_median FROM m, s
UNION ALL SELECT 'work_years' AS "column", count(work_years) AS count, any_value(m_work_years) AS raw_mean, any_value(s_work_years) AS raw_std, min((work_years - m_work_years) / coalesce(nullif(s_work_years, 0), 1)) AS scaled_min, max((work_years - m_work_years) / coalesce(nullif(s_work_years, 0), 1)) AS scaled_max, quantile_cont((work_years - m_work_years) / coalesce(nullif(s_work_years, 0), 1), 0.5) AS scaled_median FROM m, s
UNION ALL SELECT 'f6' AS "column", count(f6) AS count, any_value(m_f6) AS raw_mean, any_value(s_f6) AS raw_std, min((f6 - m_f6) / coalesce(nullif(s_f6, 0), 1)) AS scaled_min, max((f6 - m_f6) / coalesce(nullif(s_f6, 0), 1)) AS scaled_max, quantile_cont((f6 - m_f6) / coalesce(nullif(s_f6, 0), 1), 0.5) AS scaled_median FROM m, s
