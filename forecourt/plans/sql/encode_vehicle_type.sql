WITH grouped AS (
    SELECT *, CASE WHEN type_of_vehicle = 'sports car' THEN 1 WHEN type_of_vehicle IN ('luxury sedan', 'suv') THEN 2
                   WHEN type_of_vehicle IN ('hatchback', 'stationwagon', 'mid-sized sedan') THEN 3
                   WHEN coalesce(type_of_vehicle, '') IN ('others', 'mpv', '') THEN 4 ELSE 0 END AS type_group
    FROM adverts),
known AS (
    SELECT list_sort(list(DISTINCT type_of_vehicle), 'ASC', 'NULLS LAST') AS kinds,
           list_sort(list(DISTINCT type_group)) AS numbers, list_sort(list_distinct(list(transmission))) AS gearboxes
    FROM grouped WHERE split = 'train')
SELECT split, listing_id,
       array_to_string([(kind IS NOT DISTINCT FROM type_of_vehicle)::INTEGER FOR kind IN seen.kinds], '') AS type_bits,
       type_group, array_to_string([(number = type_group)::INTEGER FOR number IN seen.numbers], '') AS group_bits,
       list_position(seen.gearboxes, transmission) - 1 AS transmission_code
FROM (SELECT *, (SELECT known FROM known) AS seen FROM grouped)
