SELECT model_make, feature, count(*) AS n, count(*) - count(x) AS null_count, count(DISTINCT x) AS distinct_count,
       min(x) AS lowest, max(x) AS highest, count(x) = 0 AS unfillable,
       (sum((count(x) = 0)::INTEGER) OVER (PARTITION BY feature))::BIGINT AS unfillable_groups
FROM cells
WHERE split = 'train' AND model_make IS NOT NULL AND feature IN ('curb_weight', 'power', 'engine_cap', 'road_tax')
GROUP BY model_make, feature
