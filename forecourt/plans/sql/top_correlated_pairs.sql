WITH varying AS (SELECT feature FROM feature_statistics WHERE deviation * deviation > 0.01)
SELECT feature_a, feature_b, rho, (row_number() OVER (ORDER BY rho DESC, feature_a, feature_b))::INTEGER AS place
FROM rank_correlations
WHERE rho IS NOT NULL AND feature_a IN (FROM varying) AND feature_b IN (FROM varying)
QUALIFY place <= 3 * count(*) OVER () // 10
