WITH properties AS (SELECT concat_ws('-', address.line, address.city, address.county, address.postal_code) AS address_id,
                 ag.id AS agent_id, mls.id AS mls_id, office.id AS office_id, property_id, list_date, price,
                 price_reduced_date
          FROM (SELECT unnest(agents) AS ag, * FROM listings))
SELECT 'address_id' AS fk_column,
       count(*) FILTER (WHERE p.address_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE p.address_id IS NOT NULL AND k.address_id IS NULL) AS missing_refs,
       count(DISTINCT CASE WHEN p.address_id IS NOT NULL AND k.address_id IS NULL THEN p.address_id END) AS distinct_missing
FROM properties p LEFT JOIN (SELECT DISTINCT address_id FROM (SELECT DISTINCT address.city AS city, address.country AS country, address.county AS county,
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
  AND address.postal_code IS NOT NULL) WHERE address_id IS NOT NULL) k
  ON p.address_id = k.address_id
UNION ALL
SELECT 'agent_id' AS fk_column,
       count(*) FILTER (WHERE p.agent_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE p.agent_id IS NOT NULL AND k.agent_id IS NULL) AS missing_refs,
       count(DISTINCT CASE WHEN p.agent_id IS NOT NULL AND k.agent_id IS NULL THEN p.agent_id END) AS distinct_missing
FROM properties p LEFT JOIN (SELECT DISTINCT agent_id FROM (SELECT DISTINCT ag.advertiser_id AS advertiser_id, ag.id AS agent_id, ag.name AS name,
       ag.photo.href AS photo_href, ag."primary" AS "primary"
FROM (SELECT unnest(agents) AS ag FROM listings)
WHERE ag.id IS NOT NULL AND ag.name IS NOT NULL) WHERE agent_id IS NOT NULL) k
  ON p.agent_id = k.agent_id
UNION ALL
SELECT 'mls_id' AS fk_column,
       count(*) FILTER (WHERE p.mls_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE p.mls_id IS NOT NULL AND k.mls_id IS NULL) AS missing_refs,
       count(DISTINCT CASE WHEN p.mls_id IS NOT NULL AND k.mls_id IS NULL THEN p.mls_id END) AS distinct_missing
FROM properties p LEFT JOIN (SELECT DISTINCT mls_id FROM (SELECT DISTINCT mls.abbreviation AS abbreviation, mls.id AS mls_id, mls.name AS name, mls.plan_id AS plan_id,
       mls.type AS type
FROM listings
WHERE len(agents) > 0 AND mls.id IS NOT NULL) WHERE mls_id IS NOT NULL) k
  ON p.mls_id = k.mls_id
UNION ALL
SELECT 'office_id' AS fk_column,
       count(*) FILTER (WHERE p.office_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE p.office_id IS NOT NULL AND k.office_id IS NULL) AS missing_refs,
       count(DISTINCT CASE WHEN p.office_id IS NOT NULL AND k.office_id IS NULL THEN p.office_id END) AS distinct_missing
FROM properties p LEFT JOIN (SELECT DISTINCT office_id FROM (SELECT advertiser_id, email, website, office_id, name, photo_href
FROM (SELECT DISTINCT office.advertiser_id AS advertiser_id, office.email AS email, office.href AS website,
             office.id AS office_id, office.name AS name, office.phones AS phones, office.photo.href AS photo_href
      FROM listings WHERE len(agents) > 0)
WHERE NOT (advertiser_id IS NULL AND email IS NULL AND website IS NULL AND office_id IS NULL AND name IS NULL
           AND phones IS NULL AND photo_href IS NULL)) WHERE office_id IS NOT NULL) k
  ON p.office_id = k.office_id
