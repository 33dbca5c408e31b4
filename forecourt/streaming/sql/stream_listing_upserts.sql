SELECT listing_id, record_id, exported_at, fields[2] AS title, fields[21]::DOUBLE AS mileage, fields[30]::DOUBLE AS price
FROM judged_records WHERE status = 'loaded'
