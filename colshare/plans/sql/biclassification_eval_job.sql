WITH k AS (
  SELECT label, probability AS s FROM scored_rows
  WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)),
h AS (SELECT s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM k GROUP BY s),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s) AS cp, sum(neg) OVER (ORDER BY s) AS cn FROM h),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
             count(*) FILTER (WHERE s >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE s >= 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE s < 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE s < 0.5 AND label = 1) AS fn,
             count(*) AS total FROM k)
SELECT (SELECT sum(pos * (cn - neg / 2.0)) FROM c) / (P * N) AS auc,
       (SELECT max(abs(cp / P - cn / N)) FROM c) AS ks,
       2.0 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       (tp + tn) / nullif(total, 0) AS accuracy, tp, fp, tn, fn, 10 AS bucket_size
FROM t
