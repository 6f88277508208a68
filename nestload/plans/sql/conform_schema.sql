SELECT property_id, list_date, price, CAST(beds AS INTEGER) AS beds FROM listings
