-- Each specification of each advert after every stage of its repair.
WITH looked_up AS (
    SELECT split, listing_id, make, model,
           unnest(['curb_weight', 'power', 'engine_cap']) AS feature,
           unnest([a.curb_weight, a.power, a.engine_cap]) AS raw,
           unnest([s.curb_weight, s.power, s.engine_cap]) AS collected
    FROM adverts a LEFT JOIN first_specs s USING (listing_id)),
cleaned AS (
    SELECT *, CASE WHEN if(feature = 'curb_weight', raw > 440 AND raw < 46000, raw > 1) THEN raw END AS outliers,
           coalesce(outliers, collected) AS lookup
    FROM looked_up),
grouped AS (
    SELECT cleaned.*, coalesce(lookup, middle) AS by_group
    FROM cleaned LEFT JOIN (SELECT make, model, feature, median(lookup) AS middle
                            FROM cleaned WHERE split = 'train' GROUP BY ALL) USING (make, model, feature))
SELECT grouped.*, coalesce(by_group, middle) AS overall,
       CASE WHEN outliers IS NOT NULL THEN 'observed' WHEN lookup IS NOT NULL THEN 'lookup'
            WHEN by_group IS NOT NULL THEN 'group' WHEN middle IS NOT NULL THEN 'overall' ELSE 'none' END AS source
FROM grouped LEFT JOIN (SELECT feature, median(by_group) AS middle
                        FROM grouped WHERE split = 'train' GROUP BY ALL) USING (feature)
