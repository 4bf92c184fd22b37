WITH v AS (SELECT id, CAST(education_years AS DOUBLE) AS education_years, CAST(work_years AS DOUBLE) AS work_years,
  CASE WHEN isnan(f7) THEN NULL ELSE f7 END AS f7, CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS claim_amount FROM party_b_features),
s AS (SELECT median(education_years) AS a, median(work_years) AS b, median(f7) AS c, median(claim_amount) AS d FROM v)
SELECT id, coalesce(education_years, a), coalesce(work_years, b), coalesce(f7, c), coalesce(claim_amount, d) FROM v, s
