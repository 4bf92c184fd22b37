WITH k AS (
  SELECT label, probability AS s FROM scored_rows
  WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)),
e AS (SELECT list_sort(list_distinct(quantile_cont(s, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM k),
b AS (SELECT k.*, CAST(len(list_filter(e[2:len(e) - 1], lambda x: x < s)) AS INTEGER) AS bucket FROM k, e)
SELECT bucket, min(s) AS min_score, max(s) AS max_score, count(*) AS rows,
       count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 1) / count(*) AS positive_rate
FROM b GROUP BY bucket
