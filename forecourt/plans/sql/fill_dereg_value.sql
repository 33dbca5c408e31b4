WITH estimated AS (
    SELECT *, CASE WHEN months > 120 THEN 0 WHEN months < 0 THEN 120 ELSE 120 - months END AS months_left,
           (120 - months_left) / 12 AS age,
           arf * CASE WHEN age < 5 THEN 0.75 WHEN age < 6 THEN 0.70 WHEN age < 7 THEN 0.65 WHEN age < 8 THEN 0.60
                      WHEN age < 9 THEN 0.55 WHEN age < 10 THEN 0.50 WHEN age >= 10 THEN 0 END AS uncapped,
           if(registered >= DATE '2023-02-22' AND uncapped > 60000, 60000, uncapped) AS rebate,
           rebate + coe * months_left / 120 AS estimate
    FROM labelled)
SELECT listing_id, months_left, rebate, estimate, coalesce(dereg_value, estimate) AS dereg_value FROM estimated
