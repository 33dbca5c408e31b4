-- One row per advert and numeric column, the price included.
SELECT split, listing_id, type_of_vehicle, model_make, asked, feature, x
FROM (SELECT *, model || '_' || make AS model_make, price AS asked FROM adverts)
UNPIVOT INCLUDE NULLS (x FOR feature IN (
   manufactured, curb_weight, power, engine_cap, no_of_owners, depreciation,
   coe, road_tax, dereg_value, mileage, omv, arf, price))
