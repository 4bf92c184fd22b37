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
SELECT id,
  coalesce(age, (SELECT age FROM m WHERE age IS NOT NULL GROUP BY age ORDER BY count(*) DESC, age LIMIT 1)) AS age,
  coalesce(gender, (SELECT gender FROM m WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)) AS gender,
  coalesce(city, (SELECT city FROM m WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)) AS city,
  coalesce(education_years, (SELECT education_years FROM m WHERE education_years IS NOT NULL GROUP BY education_years ORDER BY count(*) DESC, education_years LIMIT 1)) AS education_years,
  coalesce(work_years, (SELECT work_years FROM m WHERE work_years IS NOT NULL GROUP BY work_years ORDER BY count(*) DESC, work_years LIMIT 1)) AS work_years,
  coalesce(education, (SELECT education FROM m WHERE education IS NOT NULL GROUP BY education ORDER BY count(*) DESC, education LIMIT 1)) AS education,
  coalesce(occupation, (SELECT occupation FROM m WHERE occupation IS NOT NULL GROUP BY occupation ORDER BY count(*) DESC, occupation LIMIT 1)) AS occupation
FROM m
