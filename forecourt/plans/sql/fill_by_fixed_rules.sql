WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(lifespan, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                   THEN try_strptime(lifespan, '%d-%b-%Y')::DATE END AS stated,
           coalesce(stated, (registered + INTERVAL 10 YEAR)::DATE) AS expiry
    FROM labelled)
SELECT listing_id, coalesce(mileage, months / 12 * 8000) AS mileage,
       coalesce(no_of_owners, ceil(months / 36)::INTEGER) AS no_of_owners,
       expiry AS lifespan, year(expiry)::INTEGER AS lifespan_year
FROM dated
