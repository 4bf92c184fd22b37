WITH w AS (SELECT feature, weight FROM lr_models WHERE model_id = 'lr-member-risk-v2'),
z AS (
  SELECT id, (SELECT weight FROM w WHERE feature = '_intercept')
            + (SELECT weight FROM w WHERE feature = 'f0') * f0
            + (SELECT weight FROM w WHERE feature = 'f1') * f1
            + (SELECT weight FROM w WHERE feature = 'f2') * f2 AS z
  FROM party_a_features
  WHERE f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND NOT isnan(f0) AND NOT isnan(f1) AND NOT isnan(f2))
SELECT id, z, least(greatest(0.5 + z / 4, 0), 1) AS t1,
       least(greatest(0.5 + z / 4 - z * z * z / 48, 0), 1) AS t3,
       least(greatest(0.5 + z / 4 - z * z * z / 48 + z * z * z * z * z / 480, 0), 1) AS t5,
       1 / (1 + exp(-z)) AS sig_real
FROM z
