SELECT feature, regr_count(x, asked)::BIGINT AS n, nullif(corr(x, asked), 'NaN'::DOUBLE) AS r,
       (row_number() OVER (ORDER BY r DESC NULLS LAST, feature))::INTEGER AS place
FROM feature_cells
WHERE split = 'train' AND coalesce(type_of_vehicle NOT IN ('truck', 'bus/mini bus'), true)
GROUP BY feature
