WITH based AS (
    SELECT listing_id, coalesce(opc_scheme ILIKE '%opc%', false) AS off_peak,
           0.782 * CASE WHEN power <= 7.5 THEN 200 WHEN power <= 30 THEN 200 + 2 * (power - 7.5)
                        WHEN power <= 230 THEN 250 + 3.75 * (power - 30)
                        ELSE 1525 + 10 * (power - 230) END AS power_tariff,
           0.782 * CASE WHEN engine_cap <= 600 THEN 200 WHEN engine_cap <= 1000 THEN 200 + 0.125 * (engine_cap - 600)
                        WHEN engine_cap <= 1600 THEN 250 + 0.375 * (engine_cap - 1000)
                        WHEN engine_cap <= 3000 THEN 475 + 0.75 * (engine_cap - 1600)
                        ELSE 1525 + (engine_cap - 3000) END AS capacity_tariff,
           CASE fuel_type
               WHEN 'electric' THEN power_tariff + CASE WHEN year(registered) >= 2023 THEN 700
                   WHEN year(registered) = 2022 THEN 400 WHEN year(registered) < 2022 THEN 200 END
               WHEN 'petrol-electric' THEN CASE WHEN power_tariff > capacity_tariff THEN power_tariff
                   WHEN power_tariff <= capacity_tariff THEN capacity_tariff END
               WHEN 'diesel' THEN if(0.625 * engine_cap - 100 > 525, 525, 0.625 * engine_cap - 100)
               ELSE capacity_tariff END AS base
    FROM labelled)
SELECT listing_id, power_tariff, capacity_tariff,
       if(off_peak, if(base - 500 > 70, 70, base - 500), base) AS tax,
       if(off_peak, if(base - 500 < 70, 70, base - 500), base) AS tax_floored
FROM based
