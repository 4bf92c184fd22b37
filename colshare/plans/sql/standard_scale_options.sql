WITH v AS (SELECT id, CAST(income AS DOUBLE) AS income, CASE WHEN isnan(f1) THEN NULL ELSE f1 END AS f1 FROM party_a_features),
s AS (SELECT avg(income) AS mi, coalesce(nullif(stddev_pop(income), 0), 1) AS si, avg(f1) AS mf, coalesce(nullif(stddev_pop(f1), 0), 1) AS sf FROM v)
SELECT id, income - mi AS income_center, income / si AS income_scale, f1 - mf AS f1_center, f1 / sf AS f1_scale FROM v, s
