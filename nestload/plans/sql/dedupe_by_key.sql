SELECT property_id, last_update_ts, arrived_at, price, feed
FROM (SELECT property_id, CASE WHEN regexp_full_match(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_extract(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?', 0), 'T', ' ') AS TIMESTAMP) END AS last_update_ts, arrived_at, price, feed,
             row_number() OVER (PARTITION BY property_id
                                ORDER BY CASE WHEN regexp_full_match(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_extract(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?', 0), 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST, arrived_at DESC NULLS LAST,
                                         price ASC NULLS LAST, feed ASC NULLS LAST) AS rn
      FROM listings)
WHERE rn = 1
