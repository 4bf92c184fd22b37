WITH common AS (SELECT id FROM party_a_features INTERSECT SELECT id FROM party_b_features)
SELECT 'party_a' AS party, id, f0, CAST(NULL AS DOUBLE) AS f6 FROM party_a_features WHERE id IN (SELECT id FROM common)
UNION ALL
SELECT 'party_b', id, CAST(NULL AS DOUBLE), f6 FROM party_b_features WHERE id IN (SELECT id FROM common)
