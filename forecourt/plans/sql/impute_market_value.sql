WITH means AS (
    SELECT split, listing_id,
           avg(omv_clean) FILTER (contains(model_split, model) AND reg_year = year(registered)) AS by_year,
           avg(omv_clean) FILTER (contains(model_split, model)) AS by_model, avg(omv_clean) AS by_make
    FROM adverts JOIN market_entries ON make = make_clean
    WHERE omv IS NULL GROUP BY split, listing_id),
listed AS (
    SELECT *, coalesce(omv, by_year, by_model, by_make) AS found FROM adverts LEFT JOIN means USING (split, listing_id)),
filled AS (SELECT *, coalesce(found, (SELECT median(found) FROM listed WHERE split = 'train')) AS result FROM listed)
SELECT split, listing_id, result AS omv,
       CASE WHEN omv IS NOT NULL THEN 'observed' WHEN by_year IS NOT NULL THEN 'model_year'
            WHEN by_model IS NOT NULL THEN 'model' WHEN by_make IS NOT NULL THEN 'make'
            WHEN result IS NOT NULL THEN 'overall' ELSE 'none' END AS source
FROM filled
