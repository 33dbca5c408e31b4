WITH known AS (SELECT DISTINCT unnest(tags) AS tag FROM tagged WHERE split = 'train')
SELECT split, listing_id, array_to_string([list_contains(tags, tag)::INTEGER FOR tag IN vocabulary], '') AS tag_bits,
       len(list_intersect(tags, vocabulary))::INTEGER AS known_tags, len(tags)::INTEGER - known_tags AS unseen_tags
FROM (SELECT *, (SELECT list(tag ORDER BY tag) FROM known) AS vocabulary FROM tagged)
