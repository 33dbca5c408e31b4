WITH points AS (
    SELECT indicative_price AS threshold,
           (sum(count(*) FILTER (actual)) OVER (ORDER BY indicative_price DESC))::BIGINT AS tp,
           (sum(count(*) FILTER (NOT actual)) OVER (ORDER BY indicative_price DESC))::BIGINT AS fp
    FROM guided GROUP BY indicative_price),
rates AS (SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr FROM points),
strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER earlier) * (tpr + lag(tpr, 1, 0) OVER earlier) / 2 AS strip
    FROM rates WINDOW earlier AS (ORDER BY threshold DESC))
SELECT threshold, tp, fp, tpr, fpr, sum(strip) OVER () AS auc FROM strips
