SELECT * EXCLUDE (photos) FROM listings
