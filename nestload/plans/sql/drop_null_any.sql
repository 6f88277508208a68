SELECT property_id, feed, batch_date, price, beds, list_date
FROM listings
WHERE property_id IS NOT NULL AND price IS NOT NULL AND list_date IS NOT NULL
