WITH a AS (SELECT * FROM party_a_features), b AS (SELECT * FROM party_b_features),
v AS (
  SELECT 'gender' AS "column", gender AS txt, NULL::DOUBLE AS num FROM a
  UNION ALL SELECT 'city', city, NULL FROM a
  UNION ALL SELECT 'age', NULL, age FROM a
  UNION ALL SELECT 'education', education, NULL FROM b
  UNION ALL SELECT 'occupation', occupation, NULL FROM b),
h AS (SELECT "column", txt, num, count(*) AS n FROM v WHERE txt IS NOT NULL OR num IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, num, txt) AS k,
             sum(n) OVER (PARTITION BY "column") AS present FROM h),
tot AS (SELECT 'a' AS t, count(*) AS n FROM a UNION ALL SELECT 'b', count(*) FROM b)
SELECT "column", coalesce(txt, CAST(CAST(num AS BIGINT) AS VARCHAR)) AS mode,
       (SELECT n FROM tot WHERE t = CASE WHEN "column" IN ('gender', 'city', 'age') THEN 'a' ELSE 'b' END) - present AS filled
FROM r WHERE k = 1
