SELECT property_id,
       concat_ws('-', address.line, address.city, address.county, address.postal_code) AS address_id,
       address.city AS city, address.unit AS unit, false AS address_null
FROM listings
