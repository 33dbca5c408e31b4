WITH vehicles AS (
    SELECT split, listing_id, arf, manufactured, year(registered) AS year, omv,
           CASE WHEN type_of_vehicle IN ('bus/mini bus', 'hatchback', 'luxury sedan', 'mid-sized sedan', 'mpv', 'others',
                                         'sports car', 'stationwagon', 'suv', 'truck', 'van')
                THEN type_of_vehicle END AS kind
    FROM adverts),
nearest AS (
    SELECT a.split, a.listing_id, b.arf,
           [pow(a.manufactured - b.manufactured, 2), pow(a.year - b.year, 2), pow(a.omv - b.omv, 2)] AS squares,
           if(a.kind = b.kind, 0, list_count([a.kind, b.kind])) AS other_kind
    FROM vehicles a JOIN vehicles b ON a.arf IS NULL AND b.arf IS NOT NULL AND b.split = 'train'
    QUALIFY row_number() OVER (PARTITION BY a.split, a.listing_id ORDER BY
        (coalesce(list_sum(squares), 0) + other_kind) / (list_count(squares) + 11), b.listing_id) <= 5)
SELECT split, listing_id, coalesce(arf, mean) AS arf, arf IS NULL AS was_missing
FROM vehicles LEFT JOIN (SELECT split, listing_id, avg(arf) AS mean FROM nearest GROUP BY ALL) USING (split, listing_id)
