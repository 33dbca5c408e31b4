WITH confusion AS (
    SELECT split, count(*) FILTER (actual AND guess) AS tp, count(*) FILTER (NOT actual AND guess) AS fp,
           count(*) FILTER (actual AND NOT guess) AS fn, count(*) FILTER (NOT actual AND NOT guess) AS tn
    FROM guided GROUP BY split),
classes AS (
    SELECT split, unnest([1, 0]) AS class, unnest([tp, tn]) AS hits,
           unnest([tp + fp, tn + fn]) AS guessed, unnest([tp + fn, tn + fp]) AS occurring
    FROM confusion),
counted AS (
    SELECT split, 'binary' AS averaging, hits, guessed, occurring FROM classes WHERE class = 1
    UNION ALL SELECT split, 'macro', hits, guessed, occurring FROM classes WHERE guessed + occurring > 0
    UNION ALL SELECT split, 'micro', sum(hits), sum(guessed), sum(occurring) FROM classes GROUP BY split)
SELECT split, averaging, tp, fp, fn, tn, avg(hits / greatest(guessed, 1)) AS precision_score,
       avg(hits / greatest(occurring, 1)) AS recall_score, avg(2 * hits / greatest(guessed + occurring, 1)) AS f1_score
FROM counted JOIN confusion USING (split) GROUP BY ALL
