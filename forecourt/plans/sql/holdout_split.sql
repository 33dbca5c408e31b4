SELECT CASE WHEN split = 'train' AND md5('42:' || listing_id) < '33333333' THEN 'val' ELSE split END AS split,
       listing_id,
       CASE WHEN split = 'train' AND row_number() OVER (PARTITION BY split ORDER BY md5('42:' || listing_id), listing_id)
                                     <= ceil(count(*) OVER (PARTITION BY split) / 5)
            THEN 'val' ELSE split END AS sized_split,
       nullif(description, '') AS description, price
FROM adverts
