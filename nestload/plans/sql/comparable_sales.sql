WITH usable AS (
  SELECT property_id, feed, price, beds, prop_type, address.lat AS lat, address.lon AS lon
  FROM listings
  WHERE property_id IS NOT NULL AND price IS NOT NULL AND beds IS NOT NULL AND prop_type IS NOT NULL
    AND isfinite(address.lat) AND isfinite(address.lon)
  QUALIFY row_number() OVER (PARTITION BY property_id, feed
    ORDER BY batch_date DESC, arrived_at DESC, price, beds, prop_type, lat, lon) = 1
), pairs AS (
  SELECT s.property_id, c.property_id AS comp_id, c.price AS comp_price,
    2 * 6371.0088 * asin(sqrt(least(1, sin(radians(c.lat - s.lat) / 2) ** 2
      + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - s.lon) / 2) ** 2))) AS distance_km
  FROM usable s JOIN usable c ON c.prop_type = s.prop_type AND abs(c.beds - s.beds) <= 1
  WHERE s.feed = 'list-for-sale' AND c.feed = 'list-sold'
    AND s.property_id NOT IN (SELECT property_id FROM listings WHERE feed = 'list-sold' AND property_id IS NOT NULL)
)
SELECT property_id, (row_number() OVER (PARTITION BY property_id ORDER BY distance_km, comp_id))::INT AS rank,
  comp_id, distance_km, comp_price
FROM pairs WHERE distance_km <= 5 QUALIFY rank <= 5
