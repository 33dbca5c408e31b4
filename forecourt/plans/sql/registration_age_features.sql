SELECT split, listing_id, registered AS reg_date, year(registered)::INTEGER AS reg_year,
       month(registered)::INTEGER AS reg_month, months, built AS manufactured, 2024 - built AS car_age,
       (CASE WHEN used < 120 THEN used WHEN used <= 240 THEN used - 120 WHEN used > 240 THEN 0 END)::INTEGER
           AS coe_age_left,
       CASE WHEN category ILIKE '%parf car%' THEN 0 WHEN category ILIKE '%coe car%' THEN 1 ELSE -1 END AS age_range
FROM (SELECT *, coalesce(manufactured, year(registered) - (month(registered) = 12)::INTEGER) AS built,
             12 * (2024 - year(registered)) AS used
      FROM adverts)
