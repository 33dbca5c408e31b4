SELECT split, listing_id, feature, (x - low) / if(high = low, 1, high - low) AS minmax,
       (x - mean) / if(high = low, 1, deviation) AS standard, (x - q50) / if(q75 = q25, 1, q75 - q25) AS robust
FROM feature_cells LEFT JOIN feature_statistics USING (feature)
