SELECT if(md5('42:' || listing_id) < '33333333', 'val', 'train') AS split, indicative_price,
       price >= 100000 AS actual, indicative_price >= 100000 AS guess
FROM labelled WHERE price IS NOT NULL AND indicative_price IS NOT NULL
