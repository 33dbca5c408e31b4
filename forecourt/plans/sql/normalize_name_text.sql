SELECT column_name,
       regexp_replace(regexp_replace(lower(raw), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[^a-z0-9 ]', '_', 'g') AS cleaned,
       count(*) AS n, count(DISTINCT raw) AS spellings
FROM (SELECT unnest(['make', 'model']) AS column_name, unnest([coalesce(make, ''), coalesce(model, '')]) AS raw
      FROM listings)
GROUP BY ALL
