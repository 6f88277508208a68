SELECT property_id, ph.href AS href, ph.tags[1].label AS tag
FROM (SELECT property_id, unnest(photos) AS ph FROM listings)
