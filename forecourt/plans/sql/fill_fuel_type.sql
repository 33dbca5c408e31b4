WITH candidates AS (
    SELECT split, listing_id, nullif(a.fuel_type, '') AS stated,
           flatten([[word FOR word IN ['petrol-electric', 'diesel-electric', 'diesel', 'electric', 'petrol']
                     IF contains(lower(text), word)] FOR text IN [description, features, category]])[1] AS named,
           CASE WHEN lower(s.fuel_type) NOT IN ('', 'unknown') THEN s.fuel_type END AS collected
    FROM adverts a LEFT JOIN first_specs s USING (listing_id)),
filled AS (
    SELECT split, listing_id, coalesce(stated, named, collected) AS fuel_type,
           CASE WHEN stated IS NOT NULL THEN 'observed' WHEN named IS NOT NULL THEN 'text'
                WHEN collected IS NOT NULL THEN 'lookup' ELSE 'none' END AS source
    FROM candidates),
codes AS (
    SELECT fuel_type, (row_number() OVER (ORDER BY fuel_type NULLS LAST) - 1)::INTEGER AS fuel_index
    FROM filled WHERE split = 'train' GROUP BY fuel_type)
SELECT filled.*, fuel_index FROM filled LEFT JOIN codes ON filled.fuel_type IS NOT DISTINCT FROM codes.fuel_type
