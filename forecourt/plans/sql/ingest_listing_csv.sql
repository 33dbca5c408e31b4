SELECT record_id, status, kept[1]::BIGINT AS listing_id, kept[2] AS title, replace(kept[4], '(', '') AS model,
       kept[5] AS description, CASE WHEN status = 'loaded' THEN registered END AS reg_date,
       kept[21]::DOUBLE AS mileage, kept[30]::DOUBLE AS price
FROM (SELECT *, CASE WHEN status = 'loaded' THEN fields END AS kept FROM judged_records)
