WITH places AS (
    SELECT split, listing_id, lower(title) AS text, unnest(generate_series(1, length(title))) AS start FROM adverts),
edges AS (
    SELECT * FROM places
    WHERE regexp_matches(substr(' ' || text, start, 1), '[\pL\pN_]')
          <> regexp_matches(substr(text, start, 1), '[\pL\pN_]')),
found AS (
    SELECT split, listing_id, first(name ORDER BY start, make_no) AS name
    FROM edges JOIN (SELECT make_no, lower(make_name) AS name FROM make_names WHERE make_name <> '')
         ON text[start] = name[1] AND substr(text, start, length(name)) = name
    WHERE regexp_matches(name[-1], '[\pL\pN_]') <> regexp_matches(substr(text, start + length(name), 1), '[\pL\pN_]')
    GROUP BY split, listing_id),
named AS (
    SELECT split, listing_id, coalesce(name, nullif(regexp_extract(lower(title), '[^\s\pZ]+'), '')) AS make,
           name IS NOT NULL AS matched, replace(model, '(', '') AS model
    FROM adverts LEFT JOIN found USING (split, listing_id))
SELECT *, model || '_' || make AS model_make FROM named
