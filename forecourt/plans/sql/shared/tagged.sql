SELECT split, listing_id, coalesce(list_distinct(
           [regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR piece IN string_split(lower(category), ',')]
       ), []) AS tags
FROM adverts
