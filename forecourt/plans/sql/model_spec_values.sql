SELECT model_make, feature, x AS value, count(*) AS n
FROM cells
WHERE split = 'train' AND model_make IS NOT NULL AND feature IN ('curb_weight', 'power', 'engine_cap', 'road_tax')
GROUP BY ALL
