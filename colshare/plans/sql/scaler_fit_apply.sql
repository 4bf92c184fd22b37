WITH v AS (SELECT id, month, CAST(age AS DOUBLE) AS age, CAST(income AS DOUBLE) AS income,
  CASE WHEN isnan(f0) THEN NULL ELSE f0 END AS f0, CASE WHEN isnan(f1) THEN NULL ELSE f1 END AS f1,
  CASE WHEN isnan(f2) THEN NULL ELSE f2 END AS f2 FROM party_a_features),
fit AS (SELECT * FROM v WHERE month IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun')),
s AS (SELECT avg(age) AS m_age, coalesce(nullif(stddev_pop(age), 0), 1) AS s_age, avg(income) AS m_income, coalesce(nullif(stddev_pop(income), 0), 1) AS s_income, avg(f0) AS m_f0, coalesce(nullif(stddev_pop(f0), 0), 1) AS s_f0, avg(f1) AS m_f1, coalesce(nullif(stddev_pop(f1), 0), 1) AS s_f1, avg(f2) AS m_f2, coalesce(nullif(stddev_pop(f2), 0), 1) AS s_f2 FROM fit)
SELECT id, month, (age - m_age) / s_age AS age, (income - m_income) / s_income AS income, (f0 - m_f0) / s_f0 AS f0, (f1 - m_f1) / s_f1 AS f1, (f2 - m_f2) / s_f2 AS f2
FROM v, s WHERE month IS NULL OR month NOT IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun')
