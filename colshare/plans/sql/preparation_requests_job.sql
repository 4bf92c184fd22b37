WITH a0 AS (SELECT DISTINCT * FROM party_a_features),
a AS (SELECT *, count(*) OVER (PARTITION BY uid, month) AS n FROM a0),
c0 AS (SELECT DISTINCT * FROM party_c_features),
c AS (SELECT *, count(*) OVER (PARTITION BY user_key, month) AS n FROM c0),
m AS (SELECT a.uid, a.month, a.income, coalesce(a.city, 'nan') AS city, coalesce(c.plan, 'nan') AS plan, c.score,
         CASE WHEN isnan(c.usage_minutes) THEN NULL ELSE c.usage_minutes END AS usage_minutes
  FROM a JOIN c ON a.uid = c.user_key AND a.month = c.month WHERE a.n = 1 AND c.n = 1),
f AS (SELECT uid, month, city, plan, coalesce(income, avg(income) OVER ()) AS income, coalesce(score, avg(score) OVER ()) AS score,
         coalesce(usage_minutes, avg(usage_minutes) OVER ()) AS usage_minutes FROM m),
s AS (SELECT min(income) AS i0, max(income) AS i1, min(score) AS s0, max(score) AS s1, min(usage_minutes) AS u0, max(usage_minutes) AS u1 FROM f)
SELECT uid, month,
  CASE WHEN i0 = i1 THEN 1 ELSE CAST(income > i0 + (i1 - i0) / 4 AS INTEGER) + CAST(income > i0 + 2 * (i1 - i0) / 4 AS INTEGER)
    + CAST(income > i0 + 3 * (i1 - i0) / 4 AS INTEGER) END AS income,
  (score - s0) / coalesce(nullif(s1 - s0, 0), 1) AS score, (usage_minutes - u0) / coalesce(nullif(u1 - u0, 0), 1) AS usage_minutes,
  CAST(dense_rank() OVER (ORDER BY city) - 1 AS INTEGER) AS city, CAST(dense_rank() OVER (ORDER BY plan) - 1 AS INTEGER) AS plan
FROM f, s
