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
, s AS (SELECT min(age) AS lo_age, max(age) AS hi_age, min(income) AS lo_income, max(income) AS hi_income, min(f6) AS lo_f6, max(f6) AS hi_f6, min(claim_amount) AS lo_claim_amount, max(claim_amount) AS hi_claim_amount FROM m)
SELECT id, CASE WHEN age IS NULL THEN NULL WHEN hi_age = lo_age THEN 2 ELSE CAST((age > lo_age + 1 * (hi_age - lo_age) / 5)::INT + (age > lo_age + 2 * (hi_age - lo_age) / 5)::INT + (age > lo_age + 3 * (hi_age - lo_age) / 5)::INT + (age > lo_age + 4 * (hi_age - lo_age) / 5)::INT AS INTEGER) END AS age,
  CASE WHEN income IS NULL THEN NULL WHEN hi_income = lo_income THEN 2 ELSE CAST((income > lo_income + 1 * (hi_income - lo_income) / 5)::INT + (income > lo_income + 2 * (hi_income - lo_income) / 5)::INT + (income > lo_income + 3 * (hi_income - lo_income) / 5)::INT + (income > lo_income + 4 * (hi_income - lo_income) / 5)::INT AS INTEGER) END AS income,
  CASE WHEN f6 IS NULL THEN NULL WHEN hi_f6 = lo_f6 THEN 2 ELSE CAST((f6 > lo_f6 + 1 * (hi_f6 - lo_f6) / 5)::INT + (f6 > lo_f6 + 2 * (hi_f6 - lo_f6) / 5)::INT + (f6 > lo_f6 + 3 * (hi_f6 - lo_f6) / 5)::INT + (f6 > lo_f6 + 4 * (hi_f6 - lo_f6) / 5)::INT AS INTEGER) END AS f6,
  CASE WHEN claim_amount IS NULL THEN NULL WHEN hi_claim_amount = lo_claim_amount THEN 2 ELSE CAST((claim_amount > lo_claim_amount + 1 * (hi_claim_amount - lo_claim_amount) / 5)::INT + (claim_amount > lo_claim_amount + 2 * (hi_claim_amount - lo_claim_amount) / 5)::INT + (claim_amount > lo_claim_amount + 3 * (hi_claim_amount - lo_claim_amount) / 5)::INT + (claim_amount > lo_claim_amount + 4 * (hi_claim_amount - lo_claim_amount) / 5)::INT AS INTEGER) END AS claim_amount
FROM m, s
