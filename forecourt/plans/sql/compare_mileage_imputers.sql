WITH known AS (
    SELECT *, md5('42:' || listing_id) < '33333333' AS held_out FROM labelled WHERE mileage IS NOT NULL AND months > 0),
train AS (SELECT * FROM known WHERE NOT held_out),
estimates AS (
    SELECT unnest(['median', 'fixed_rate', 'overall_rate', 'type_rate']) AS method,
           unnest([(SELECT median(mileage) FROM train), months / 12 * 8000,
                   months * (SELECT avg(mileage / months) FROM train), months * rate]) - mileage AS error
    FROM known
    LEFT JOIN (SELECT type_of_vehicle, avg(mileage / months) AS rate FROM train GROUP BY ALL) USING (type_of_vehicle)
    WHERE held_out)
SELECT method, count(error) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM estimates GROUP BY method
