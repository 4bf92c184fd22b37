WITH k AS (
  SELECT 'party_a' AS party, CAST(id AS VARCHAR) AS k1, '' AS k2, '' AS mark FROM party_a_features
  UNION ALL SELECT 'party_b', CAST(id AS VARCHAR), '', '' FROM party_b_features
  UNION ALL SELECT 'party_c', user_key, month, '|' FROM party_c_features)
SELECT party, coalesce(k1, '') || mark || coalesce(k2, '') AS key_text,
  CASE WHEN k1 IS NULL OR k2 IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason, count(*) AS rows
FROM k GROUP BY party, k1, k2, mark HAVING k1 IS NULL OR k2 IS NULL OR count(*) > 1
