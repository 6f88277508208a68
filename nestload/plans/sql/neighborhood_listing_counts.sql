SELECT neighborhood_id, count(*) AS n_rows, count(DISTINCT property_id) AS n_properties
FROM (SELECT property_id,
             unnest(list_distinct(list_filter(list_transform(address.neighborhoods, lambda n: n.id), lambda x: x IS NOT NULL)))
               AS neighborhood_id
      FROM listings)
GROUP BY neighborhood_id
