WITH t AS (SELECT id, CASE WHEN f7 IS NULL OR isnan(f7) THEN 'nan' ELSE CAST(f7 AS VARCHAR) END AS f7,
  CASE WHEN claim_amount IS NULL OR isnan(claim_amount) THEN 'nan' ELSE CAST(claim_amount AS VARCHAR) END AS claim_amount FROM party_b_features)
SELECT id, CAST(dense_rank() OVER (ORDER BY f7) - 1 AS INTEGER) AS f7,
       CAST(dense_rank() OVER (ORDER BY claim_amount) - 1 AS INTEGER) AS claim_amount FROM t
