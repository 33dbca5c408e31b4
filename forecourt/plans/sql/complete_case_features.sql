SELECT listing_id, manufactured, curb_weight, power, engine_cap, no_of_owners, depreciation,
       coe, road_tax, dereg_value, mileage, omv, arf, price
FROM labelled
WHERE depreciation IS NOT NULL AND price IS NOT NULL
  AND coalesce(type_of_vehicle NOT IN ('truck', 'bus/mini bus'), true)
