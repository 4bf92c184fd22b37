WITH b AS (SELECT * FROM party_b_features),
cats AS (
  SELECT 'education' AS "column", education AS v, NULL::BIGINT AS n FROM b
  UNION SELECT 'occupation', occupation, NULL FROM b
  UNION SELECT 'label', NULL, label FROM b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY v NULLS LAST, n NULLS LAST) AS k,
                  count(*) OVER (PARTITION BY "column") AS size FROM cats),
kept AS (SELECT * FROM ranked WHERE NOT (k = 1 AND ("column" <> 'label' OR size = 2)))
SELECT b.id, kept."column", coalesce(kept.v, CAST(kept.n AS VARCHAR), 'nan') AS category,
       CAST(CASE kept."column"
              WHEN 'education' THEN b.education IS NOT DISTINCT FROM kept.v
              WHEN 'occupation' THEN b.occupation IS NOT DISTINCT FROM kept.v
              ELSE b.label IS NOT DISTINCT FROM kept.n END AS DOUBLE) AS value
FROM b, kept
