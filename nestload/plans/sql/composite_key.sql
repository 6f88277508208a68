SELECT property_id, batch_date,
       concat_ws('-', address.line, address.city, address.county, address.postal_code) AS address_id
FROM listings
