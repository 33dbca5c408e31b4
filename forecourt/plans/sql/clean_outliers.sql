WITH cleaned AS (
    SELECT *, CASE WHEN curb_weight > 440 AND curb_weight < 46000 THEN curb_weight END AS weight,
           CASE WHEN power > 1 THEN power END AS kilowatts, CASE WHEN engine_cap > 1 THEN engine_cap END AS capacity,
           if(capacity <= 1600, 106000, 150001) AS record
    FROM adverts)
SELECT split, listing_id, weight AS curb_weight, kilowatts AS power, capacity AS engine_cap,
       if(coe > record, record, coe) AS coe,
       (list_count([curb_weight, power, engine_cap]) - list_count([weight, kilowatts, capacity]))::INTEGER AS nulled,
       coalesce(coe > record, false) AS coe_capped
FROM cleaned
