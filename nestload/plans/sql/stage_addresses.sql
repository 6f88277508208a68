SELECT DISTINCT address.city AS city, address.country AS country, address.county AS county,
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
  AND address.postal_code IS NOT NULL
