SELECT DISTINCT property_id, feed, batch_date, price, agents FROM listings
