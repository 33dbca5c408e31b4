-- Every two numeric columns of a labelled advert; a value counts only if its partner is there.
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN b.x IS NOT NULL THEN a.x END AS a, CASE WHEN a.x IS NOT NULL THEN b.x END AS b
FROM cells a JOIN cells b USING (split, listing_id)
WHERE split = 'train' AND a.feature < b.feature
