WITH fit AS (SELECT DISTINCT coalesce(city, 'nan') AS class FROM party_a_features WHERE month IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun')),
codes AS (SELECT class, CAST(row_number() OVER (ORDER BY class) - 1 AS INTEGER) AS code FROM fit),
ap AS (SELECT id, month, city FROM party_a_features WHERE month IS NULL OR month NOT IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun'))
SELECT id, month, city, code AS city_code, code IS NOT NULL AS seen FROM ap LEFT JOIN codes ON coalesce(ap.city, 'nan') = codes.class
