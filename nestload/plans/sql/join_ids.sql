SELECT property_id, batch_date,
       CASE WHEN len(address.neighborhoods) > 0
            THEN array_to_string(list_transform(address.neighborhoods, lambda n: coalesce(n.id, 'null')), '|') END AS neighborhoods
FROM listings
