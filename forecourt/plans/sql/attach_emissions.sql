WITH figures AS (
    SELECT listing_id, try_cast(regexp_extract(emission_text, '([0-9]+)[\s\pZ]*g/km', 1) AS DOUBLE) AS figure
    FROM listing_emissions QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY row_no) = 1),
stated AS (SELECT split, listing_id, figure FROM adverts LEFT JOIN figures USING (listing_id))
SELECT split, listing_id, coalesce(figure, middle) AS emission_data,
       CASE WHEN figure IS NOT NULL THEN 'lookup' WHEN middle IS NOT NULL THEN 'overall' ELSE 'none' END AS source
FROM (SELECT *, (SELECT median(figure) FROM stated WHERE split = 'train') AS middle FROM stated)
