WITH rates AS (SELECT type_of_vehicle, CASE WHEN months > 0 THEN mileage / months END AS rate FROM labelled)
SELECT split, listing_id, coalesce(mileage, months * type_rate) AS mileage,
       coalesce(mileage, months * (SELECT avg(rate) FROM rates)) AS by_overall_rate
FROM adverts
LEFT JOIN (SELECT type_of_vehicle, coalesce(avg(rate), 0) AS type_rate FROM rates GROUP BY ALL) USING (type_of_vehicle)
