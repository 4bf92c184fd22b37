WITH common AS (SELECT DISTINCT id FROM party_a_features WHERE id IN (SELECT id FROM party_b_features)),
ra AS (SELECT count(*) AS n FROM party_a_features WHERE id IN (SELECT id FROM common))
SELECT 'party_a' AS party, (SELECT count(*) FROM party_a_features) AS original_count,
       (SELECT n FROM ra) AS intersection_count, (SELECT n FROM ra) AS receiver_count
UNION ALL
SELECT 'party_b', (SELECT count(*) FROM party_b_features), -1, (SELECT n FROM ra)
