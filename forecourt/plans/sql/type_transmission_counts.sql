WITH stated AS (SELECT * FROM listings WHERE type_of_vehicle IS NOT NULL AND transmission IS NOT NULL)
SELECT type_of_vehicle, transmission, count(listing_id) AS n
FROM (SELECT DISTINCT type_of_vehicle, unnest((SELECT list(DISTINCT transmission) FROM stated)) AS transmission
      FROM stated)
LEFT JOIN stated USING (type_of_vehicle, transmission)
GROUP BY ALL
