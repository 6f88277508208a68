SELECT property_id, price, min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date,
       count(*) AS n_rows
FROM listings
WHERE property_id IS NOT NULL AND price IS NOT NULL
GROUP BY property_id, price
