WITH aged AS (
    SELECT *, 2024 - coalesce(manufactured, year(registered) - (month(registered) = 12)::INTEGER) AS car_age
    FROM adverts),
train AS (SELECT * FROM aged WHERE split = 'train'),
means AS (
    SELECT *, (SELECT avg(depreciation) FROM train) AS overall
    FROM aged
    LEFT JOIN (SELECT make, model, car_age, avg(depreciation) AS by_age FROM train GROUP BY ALL)
        USING (make, model, car_age)
    LEFT JOIN (SELECT make, model, avg(depreciation) AS by_model FROM train GROUP BY ALL) USING (make, model))
SELECT split, listing_id, car_age, coalesce(depreciation, by_age, by_model, overall) AS depreciation,
       CASE WHEN depreciation IS NOT NULL THEN 'observed' WHEN by_age IS NOT NULL THEN 'model_age'
            WHEN by_model IS NOT NULL THEN 'model' WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS source
FROM means
