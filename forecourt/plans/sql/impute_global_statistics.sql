WITH modes AS (
    SELECT feature, x AS by_mode FROM feature_cells WHERE split = 'train' AND x IS NOT NULL GROUP BY feature, x
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x) = 1)
SELECT split, listing_id, feature, mean AS by_mean, q50 AS by_median, by_mode, 0::DOUBLE AS by_constant
FROM feature_cells LEFT JOIN feature_statistics USING (feature) LEFT JOIN modes USING (feature)
WHERE x IS NULL
