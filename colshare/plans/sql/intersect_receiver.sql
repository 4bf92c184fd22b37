WITH common AS (SELECT id FROM party_a_features INTERSECT SELECT id FROM party_b_features),
na AS (SELECT count(*) AS n FROM party_a_features WHERE id IN (SELECT id FROM common)),
nb AS (SELECT count(*) AS n FROM party_b_features WHERE id IN (SELECT id FROM common))
SELECT 1 AS run, 'party_a' AS party, false AS receives, -1 AS rows, 'party_b' AS receiver
UNION ALL SELECT 1, 'party_b', true, (SELECT n FROM nb), 'party_b'
UNION ALL SELECT 2, 'party_a', true, (SELECT n FROM na), 'party_b'
UNION ALL SELECT 2, 'party_b', true, (SELECT n FROM nb), 'party_b'
UNION ALL SELECT 3, 'party_a', true, (SELECT n FROM na), 'party_a'
UNION ALL SELECT 3, 'party_b', true, (SELECT n FROM nb), 'party_a'
