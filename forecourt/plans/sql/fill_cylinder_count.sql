WITH stated AS (
    SELECT split, listing_id, make, model,
           regexp_extract(features, '(?:^|[^\pL\pN_])([0-9]+[ -]?cylinders?|[vV] ?[0-9]+)(?:[^\pL\pN_]|$)', 1) AS phrase,
           try_cast(regexp_extract(phrase, '[0-9]+') AS DOUBLE) AS number,
           CASE WHEN number BETWEEN 1 AND 12 THEN number END AS cylinders
    FROM adverts),
modes AS (
    SELECT make, model, cylinders AS usual FROM stated WHERE split = 'train' AND cylinders IS NOT NULL
    GROUP BY make, model, cylinders
    QUALIFY row_number() OVER (PARTITION BY make, model ORDER BY count(*) DESC, cylinders) = 1),
grouped AS (SELECT *, coalesce(cylinders, usual) AS found FROM stated LEFT JOIN modes USING (make, model))
SELECT split, listing_id, coalesce(found, middle) AS cylinder_cnt,
       CASE WHEN cylinders IS NOT NULL THEN 'text' WHEN found IS NOT NULL THEN 'group'
            WHEN cylinder_cnt IS NOT NULL THEN 'overall' ELSE 'none' END AS source
FROM (SELECT *, (SELECT median(found) FROM grouped WHERE split = 'train') AS middle FROM grouped)
