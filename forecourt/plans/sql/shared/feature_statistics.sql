SELECT feature, min(x) AS low, max(x) AS high, avg(x) AS mean, stddev_pop(x) AS deviation,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
FROM feature_cells WHERE split = 'train' GROUP BY feature
