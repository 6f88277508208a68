WITH seen AS (
  SELECT DISTINCT lower(trim(address.city)) AS city, lower(trim(address.state_code)) AS state_code,
    property_id, feed, batch_date
  FROM listings WHERE property_id IS NOT NULL AND address.city IS NOT NULL AND address.state_code IS NOT NULL
), offered AS (
  SELECT city, state_code, property_id, min(batch_date) AS day FROM seen WHERE feed = 'list-for-sale' GROUP BY ALL
), sold AS (
  SELECT o.city, o.state_code, o.property_id, min(s.batch_date) - o.day AS days
  FROM offered o LEFT JOIN seen s ON s.city = o.city AND s.state_code = o.state_code
    AND s.property_id = o.property_id AND s.feed = 'list-sold' AND s.batch_date > o.day
  GROUP BY o.city, o.state_code, o.property_id, o.day
)
SELECT city, state_code, count(*) AS n_offered, count(days) AS n_sold,
  count(days) / count(*) AS sold_share, quantile_cont(days::DOUBLE, 0.5) AS median_days
FROM sold GROUP BY city, state_code
