SELECT property_id, batch_date, address.city AS city, address.country AS country, address.county AS county,
       address.county_needed_for_uniq AS county_needed_for_uniq, address.fips_code AS fips_code, address.lat AS lat,
       address.line AS line, address.lon AS lon, address.neighborhood_name AS neighborhood_name,
       address.neighborhoods AS neighborhoods, address.postal_code AS postal_code, address.state AS state,
       address.state_code AS state_code, address.street AS street, address.street_number AS street_number,
       address.street_suffix AS street_suffix, address.time_zone AS time_zone, address.unit AS unit
FROM listings
