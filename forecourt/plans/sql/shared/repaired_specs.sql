SELECT split, listing_id,
       max(overall) FILTER (feature = 'curb_weight') AS curb_weight,
       max(source) FILTER (feature = 'curb_weight') AS curb_weight_source,
       max(overall) FILTER (feature = 'power') AS power,
       max(source) FILTER (feature = 'power') AS power_source,
       max(overall) FILTER (feature = 'engine_cap') AS engine_cap,
       max(source) FILTER (feature = 'engine_cap') AS engine_cap_source
FROM spec_stages GROUP BY split, listing_id
