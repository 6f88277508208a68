SELECT address_id, count(*) AS n_variants
FROM (SELECT DISTINCT concat_ws('-', address.line, address.city, address.county, address.postal_code) AS address_id,
             address.line AS line, address.unit AS unit, address.city AS city, address.county AS county,
             address.state_code AS state_code, address.postal_code AS postal_code
      FROM listings WHERE address IS NOT NULL)
GROUP BY address_id
HAVING count(*) >= 2
