WITH pf AS (SELECT property_id, feed, min(batch_date) AS first_d, max(batch_date) AS last_d
            FROM listings WHERE property_id IS NOT NULL GROUP BY property_id, feed)
SELECT a.feed AS from_feed, b.feed AS to_feed, count(DISTINCT a.property_id) AS n_properties
FROM pf a JOIN pf b ON a.property_id = b.property_id AND a.feed <> b.feed AND a.first_d < b.last_d
GROUP BY a.feed, b.feed
