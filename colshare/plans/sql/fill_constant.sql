SELECT id, coalesce(income, 0) AS income, CASE WHEN f1 IS NULL OR isnan(f1) THEN -1.0 ELSE f1 END AS f1,
       coalesce(city, 'unknown') AS city FROM party_a_features
