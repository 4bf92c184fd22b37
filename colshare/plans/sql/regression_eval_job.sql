WITH k AS (
  SELECT actual_value AS y, predicted_value AS p, actual_value - predicted_value AS e FROM regression_rows
  WHERE actual_value IS NOT NULL AND predicted_value IS NOT NULL AND NOT isnan(actual_value) AND NOT isnan(predicted_value))
SELECT count(*) AS rows, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       avg(CASE WHEN y <> 0 THEN abs(e / y) END) AS mape,
       1 - avg(e * e) / nullif(var_pop(y), 0) AS r2_score,
       1 - var_pop(e) / nullif(var_pop(y), 0) AS explained_variance
FROM k
