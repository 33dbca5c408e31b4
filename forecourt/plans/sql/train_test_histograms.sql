WITH usable AS (SELECT * FROM feature_cells WHERE isfinite(x)),
bounds AS (
    SELECT feature, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, max(x) + pad AS high
    FROM usable GROUP BY feature),
placed AS (
    SELECT split, feature, least(floor(30 * (x - low) / (high - low)), 29) AS bin
    FROM usable JOIN bounds USING (feature))
SELECT feature, bin::INTEGER AS bin, low + bin * (high - low) / 30 AS bin_start,
       low + (bin + 1) * (high - low) / 30 AS bin_end,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM (SELECT *, unnest(range(30)) AS bin FROM bounds) LEFT JOIN placed USING (feature, bin)
GROUP BY feature, bin, low, high
