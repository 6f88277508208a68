SELECT property_id, feed, batch_date, CASE WHEN agents IS NULL THEN 'null' ELSE 'empty' END AS reason
FROM listings
WHERE agents IS NULL OR len(agents) = 0
