SELECT feature_a, feature_b, count(a) AS n, nullif(corr(a, b), 'NaN'::DOUBLE) AS r
FROM column_pairs GROUP BY feature_a, feature_b
