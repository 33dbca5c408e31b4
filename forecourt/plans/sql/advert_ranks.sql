SELECT listing_id, feature, x AS value,
       CASE WHEN x IS NOT NULL THEN rank() OVER (PARTITION BY feature ORDER BY x)
                                    + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 END AS rank
FROM cells WHERE split = 'train'
