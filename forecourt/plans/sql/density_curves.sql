WITH usable AS (SELECT feature, x AS value FROM cells WHERE split = 'train' AND isfinite(x)),
grids AS (
    SELECT feature, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
           unnest(range(200))::INTEGER AS point
    FROM usable GROUP BY feature HAVING low < high),
heights AS (
    SELECT feature, point, x, bandwidth, avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / sqrt(2 * pi()) AS height
    FROM (SELECT *, low + point * (high - low) / 199 AS x FROM grids) JOIN usable USING (feature) GROUP BY ALL)
SELECT feature, point, x, bandwidth, if(height < 1e-12, 0, height / bandwidth) AS density FROM heights
