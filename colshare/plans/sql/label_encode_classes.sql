WITH v AS (
  SELECT 'city' AS "column", coalesce(city, 'nan') AS class FROM party_a_features
  UNION ALL SELECT 'gender', coalesce(gender, 'nan') FROM party_a_features
  UNION ALL SELECT 'age', coalesce(CAST(age AS VARCHAR), 'nan') FROM party_a_features
  UNION ALL SELECT 'plan', coalesce(plan, 'nan') FROM party_c_features
  UNION ALL SELECT 'month', coalesce(month, 'nan') FROM party_c_features),
c AS (SELECT "column", class, count(*) AS rows FROM v GROUP BY 1, 2)
SELECT "column", class, CAST(row_number() OVER (PARTITION BY "column" ORDER BY class) - 1 AS INTEGER) AS code, rows FROM c
