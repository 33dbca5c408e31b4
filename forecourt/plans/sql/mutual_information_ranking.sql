WITH binned AS (
    SELECT feature, count(*) OVER (PARTITION BY feature) AS n,
           20 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1) // count(*) OVER (PARTITION BY feature) AS own,
           20 * (rank() OVER (PARTITION BY feature ORDER BY asked) - 1) // count(*) OVER (PARTITION BY feature) AS other
    FROM feature_cells WHERE split = 'train' AND x IS NOT NULL AND asked IS NOT NULL),
shares AS (SELECT feature, n, own, other, count(*) / n AS p FROM binned GROUP BY feature, n, own, other),
terms AS (
    SELECT feature, n,
           p * ln(p / (sum(p) OVER (PARTITION BY feature, own) * sum(p) OVER (PARTITION BY feature, other))) AS term
    FROM shares)
SELECT feature, coalesce(max(n), 0) AS n, coalesce(sum(term), 0) AS information,
       (row_number() OVER (ORDER BY information DESC, feature))::INTEGER AS place, place <= 5 AS selected
FROM feature_statistics LEFT JOIN terms USING (feature)
GROUP BY feature
