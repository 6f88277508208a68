SELECT property_id, batch_date, list_sort(list_distinct(list(feed))) AS feeds, count(*) AS n_rows
FROM listings
WHERE property_id IS NOT NULL
GROUP BY property_id, batch_date
HAVING count(DISTINCT feed) >= 2
