SELECT DISTINCT property_id, ph.description AS description, ph.href AS href, ph.title AS title, ph.type AS type,
       ph.tags[1].label AS tag
FROM (SELECT property_id, unnest(photos) AS ph FROM listings WHERE len(agents) > 0)
WHERE len(ph.tags) > 0 AND property_id IS NOT NULL AND ph.href IS NOT NULL
