WITH common AS (
  SELECT uid AS k, month FROM party_a_features WHERE uid IS NOT NULL AND month IS NOT NULL
  INTERSECT SELECT user_key, month FROM party_c_features WHERE user_key IS NOT NULL AND month IS NOT NULL),
c AS (SELECT * FROM party_c_features WHERE (user_key, month) IN (SELECT (k, month) FROM common))
SELECT plan, count(*) AS rows, count(DISTINCT user_key) AS users, avg(score) AS mean_score,
       avg(CASE WHEN isnan(usage_minutes) THEN NULL ELSE usage_minutes END) AS mean_usage,
       quantile_cont(CASE WHEN isnan(usage_minutes) THEN NULL ELSE usage_minutes END, 0.5) AS median_usage
FROM c GROUP BY plan
