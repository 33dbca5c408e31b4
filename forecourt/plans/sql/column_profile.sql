WITH kinds AS (SELECT column_name, column_type FROM (DESCRIBE listings)),
texts AS (
    SELECT split, column_name, text
    FROM (SELECT COLUMNS(* EXCLUDE (registered, months))::VARCHAR FROM adverts)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (split)))))
SELECT split, column_name, replace(lower(column_type), 'varchar', 'string') AS data_type, count(*) AS n,
       count(*) - count(text) AS null_count,
       count(DISTINCT if(column_type = 'DOUBLE' AND text = '-0.0', '0.0', text)) AS distinct_count
FROM texts JOIN kinds USING (column_name)
WHERE (split, column_name) <> ('test', 'price')
GROUP BY ALL
