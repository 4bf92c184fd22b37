WITH v AS (SELECT user_key, month, CAST(score AS DOUBLE) AS score, CASE WHEN isnan(usage_minutes) THEN NULL ELSE usage_minutes END AS u FROM party_c_features),
s AS (SELECT min(score) AS ls, coalesce(nullif(max(score) - min(score), 0), 1) AS rs, min(u) AS lu, coalesce(nullif(max(u) - min(u), 0), 1) AS ru FROM v)
SELECT user_key, month, (score - ls) / rs * 2 - 1 AS score, (u - lu) / ru * 2 - 1 AS usage_minutes FROM v, s
