WITH terms AS (
    SELECT split, listing_id, unnest(list_concat(
               [concat_ws('=', 'type', type_of_vehicle), concat_ws('=', 'make', makes.make),
                concat_ws('=', 'model', model_make)],
               ['tag=' || tag FOR tag IN tags])) AS term
    FROM adverts JOIN makes USING (split, listing_id) JOIN tagged USING (split, listing_id)),
numbered AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS number FROM terms WHERE split = 'train' GROUP BY term)
SELECT split, listing_id, coalesce(string_agg(number, ',' ORDER BY number), '') AS positions,
       count(number)::INTEGER AS known_terms, (count(*) - count(number))::INTEGER AS unseen_terms,
       (SELECT count(*) FROM numbered) AS vocabulary_size
FROM terms LEFT JOIN numbered USING (term)
GROUP BY split, listing_id
