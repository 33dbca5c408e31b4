SELECT listing_id, fuel_type, if(isnan(kerb_weight), NULL, kerb_weight) AS curb_weight,
       if(isnan(power), NULL, power) AS power, if(isnan(engine_capacity), NULL, engine_capacity) AS engine_cap
FROM listing_specs
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY row_no) = 1
