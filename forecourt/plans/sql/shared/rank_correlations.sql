SELECT feature_a, feature_b, count(a) AS n,
       nullif(corr(rank_a, rank_b) FILTER (a IS NOT NULL), 'NaN'::DOUBLE) AS rho
FROM (SELECT *,
          rank() OVER (PARTITION BY feature_a, feature_b ORDER BY a)
              + (count(*) OVER (PARTITION BY feature_a, feature_b, a) - 1) / 2 AS rank_a,
          rank() OVER (PARTITION BY feature_a, feature_b ORDER BY b)
              + (count(*) OVER (PARTITION BY feature_a, feature_b, b) - 1) / 2 AS rank_b
      FROM column_pairs)
GROUP BY feature_a, feature_b
