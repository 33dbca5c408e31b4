SELECT model_make, count(DISTINCT fuel) AS fuel_count,
       string_agg(DISTINCT fuel, ',' ORDER BY fuel) AS fuel_types, count(*) AS n
FROM (SELECT model || '_' || make AS model_make, nullif(fuel_type, '') AS fuel FROM listings)
WHERE model_make IS NOT NULL
GROUP BY model_make HAVING fuel_count >= 3
