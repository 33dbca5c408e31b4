SELECT type_of_vehicle, count(*) AS n,
       CASE WHEN min(year) < max(year) THEN regr_slope(mileage, year) END AS slope,
       CASE WHEN min(year) < max(year) THEN regr_intercept(mileage, year) END AS intercept,
       CASE WHEN min(year) < max(year) AND min(mileage) < max(mileage) THEN regr_r2(mileage, year) END AS r2
FROM (SELECT *, year(registered) AS year FROM labelled)
WHERE mileage IS NOT NULL AND year IS NOT NULL AND type_of_vehicle <> 'sports car'
GROUP BY type_of_vehicle
