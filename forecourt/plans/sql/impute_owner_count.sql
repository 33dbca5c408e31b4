WITH ratios AS (SELECT months / no_of_owners AS ratio FROM labelled WHERE months IS NOT NULL AND no_of_owners <> 0)
SELECT split, listing_id,
       coalesce(no_of_owners, months / nullif((SELECT avg(ratio) FROM ratios), 0)) AS no_of_owners,
       coalesce(no_of_owners, months / nullif((SELECT median(ratio) FROM ratios), 0)) AS by_median,
       coalesce(no_of_owners, months / nullif(
           (SELECT ratio FROM ratios GROUP BY ratio ORDER BY count(*) DESC, ratio LIMIT 1), 0)) AS by_mode
FROM adverts
