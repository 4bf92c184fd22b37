WITH common AS (
  SELECT uid AS k, month FROM party_a_features WHERE uid IS NOT NULL AND month IS NOT NULL
  INTERSECT SELECT user_key, month FROM party_c_features WHERE user_key IS NOT NULL AND month IS NOT NULL)
SELECT 'party_a' AS party, uid AS key_text, month FROM party_a_features WHERE (uid, month) IN (SELECT (k, month) FROM common)
UNION ALL
SELECT 'party_c', user_key, month FROM party_c_features WHERE (user_key, month) IN (SELECT (k, month) FROM common)
