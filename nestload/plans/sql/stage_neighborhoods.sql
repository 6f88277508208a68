SELECT DISTINCT n.city AS city, n.id AS neighborhood_id, n.level AS level, n.name AS name, n.state_code AS state_code
FROM (SELECT unnest(address.neighborhoods) AS n FROM listings WHERE len(agents) > 0)
WHERE n.id IS NOT NULL AND n.city IS NOT NULL AND n.name IS NOT NULL AND n.state_code IS NOT NULL
