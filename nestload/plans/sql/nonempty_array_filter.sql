SELECT property_id, ph.href AS href, CAST(len(ph.tags) AS INTEGER) AS tag_count
FROM (SELECT property_id, unnest(photos) AS ph FROM listings)
WHERE len(ph.tags) > 0
