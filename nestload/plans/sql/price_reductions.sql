WITH p AS (SELECT property_id, batch_date, price FROM listings WHERE property_id IS NOT NULL AND price IS NOT NULL),
f AS (SELECT property_id, min(batch_date) AS d FROM p GROUP BY property_id),
fp AS (SELECT p.property_id, max(p.price) AS first_price FROM p JOIN f ON p.property_id = f.property_id AND p.batch_date = f.d
       GROUP BY p.property_id),
mp AS (SELECT property_id, min(price) AS min_price FROM p GROUP BY property_id)
SELECT fp.property_id, first_price, min_price, 100.0 * (first_price - min_price) / first_price AS reduction_pct
FROM fp JOIN mp USING (property_id)
WHERE min_price < first_price
