WITH addresses AS (SELECT DISTINCT address.city AS city, address.country AS country, address.county AS county,
       address.county_needed_for_uniq AS county_needed_for_uniq, address.fips_code AS fips_code, address.lat AS latitude,
       address.line AS address_line, address.lon AS longitude, address.neighborhood_name AS neighborhood_name,
       CASE WHEN len(address.neighborhoods) > 0
            THEN array_to_string(list_transform(address.neighborhoods, lambda n: coalesce(n.id, 'null')), '|') END AS neighborhoods,
       address.postal_code AS postal_code, address.state AS state, address.state_code AS state_code,
       address.street AS street, address.street_number AS street_number, address.street_suffix AS street_suffix,
       address.time_zone AS time_zone, address.unit AS unit,
       concat_ws('-', address.line, address.city, address.county, address.postal_code) AS address_id
FROM listings
WHERE len(agents) > 0 AND address.line IS NOT NULL AND address.city IS NOT NULL AND address.county IS NOT NULL
  AND address.postal_code IS NOT NULL),
agents AS (SELECT DISTINCT ag.advertiser_id AS advertiser_id, ag.id AS agent_id, ag.name AS name,
       ag.photo.href AS photo_href, ag."primary" AS "primary"
FROM (SELECT unnest(agents) AS ag FROM listings)
WHERE ag.id IS NOT NULL AND ag.name IS NOT NULL),
mls AS (SELECT DISTINCT mls.abbreviation AS abbreviation, mls.id AS mls_id, mls.name AS name, mls.plan_id AS plan_id,
       mls.type AS type
FROM listings
WHERE len(agents) > 0 AND mls.id IS NOT NULL),
neighborhoods AS (SELECT DISTINCT n.city AS city, n.id AS neighborhood_id, n.level AS level, n.name AS name, n.state_code AS state_code
FROM (SELECT unnest(address.neighborhoods) AS n FROM listings WHERE len(agents) > 0)
WHERE n.id IS NOT NULL AND n.city IS NOT NULL AND n.name IS NOT NULL AND n.state_code IS NOT NULL),
offices AS (SELECT advertiser_id, email, website, office_id, name, photo_href
FROM (SELECT DISTINCT office.advertiser_id AS advertiser_id, office.email AS email, office.href AS website,
             office.id AS office_id, office.name AS name, office.phones AS phones, office.photo.href AS photo_href
      FROM listings WHERE len(agents) > 0)
WHERE NOT (advertiser_id IS NULL AND email IS NULL AND website IS NULL AND office_id IS NULL AND name IS NULL
           AND phones IS NULL AND photo_href IS NULL)),
phones AS (SELECT DISTINCT office_id, ph.number AS number, ph."primary" AS "primary", ph.type AS type
FROM (SELECT office.id AS office_id, unnest(office.phones) AS ph FROM listings WHERE len(agents) > 0)
WHERE ph.number IS NOT NULL),
photos AS (SELECT DISTINCT property_id, ph.description AS description, ph.href AS href, ph.title AS title, ph.type AS type,
       ph.tags[1].label AS tag
FROM (SELECT property_id, unnest(photos) AS ph FROM listings WHERE len(agents) > 0)
WHERE len(ph.tags) > 0 AND property_id IS NOT NULL AND ph.href IS NOT NULL),
properties AS (SELECT concat_ws('-', address.line, address.city, address.county, address.postal_code) AS address_id,
                 ag.id AS agent_id, mls.id AS mls_id, office.id AS office_id, property_id, list_date, price,
                 price_reduced_date
          FROM (SELECT unnest(agents) AS ag, * FROM listings))
SELECT 'addresses' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT address_id FROM addresses)) AS row_count
UNION ALL SELECT 'agents', (SELECT count(*) FROM (SELECT DISTINCT agent_id FROM agents))
UNION ALL SELECT 'mls', (SELECT count(*) FROM (SELECT DISTINCT mls_id FROM mls))
UNION ALL SELECT 'neighborhoods', (SELECT count(*) FROM (SELECT DISTINCT neighborhood_id FROM neighborhoods))
UNION ALL SELECT 'offices', (SELECT count(*) FROM (SELECT DISTINCT office_id, advertiser_id FROM offices))
UNION ALL SELECT 'phones', (SELECT count(*) FROM (SELECT DISTINCT office_id, number FROM phones))
UNION ALL SELECT 'photos', (SELECT count(*) FROM (SELECT DISTINCT property_id, href FROM photos))
UNION ALL SELECT 'properties', (SELECT count(*) FROM (SELECT DISTINCT agent_id, office_id, property_id, list_date, price,
                                                        price_reduced_date FROM properties))
