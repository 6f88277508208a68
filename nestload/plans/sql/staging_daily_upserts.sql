SELECT agent_id, office_id, property_id, list_date, price, price_reduced_date, prop_status, last_update, batch_date
FROM (SELECT ag.id AS agent_id, office.id AS office_id, property_id, list_date, price, price_reduced_date, prop_status,
             last_update, batch_date,
             row_number() OVER (PARTITION BY ag.id, office.id, property_id, list_date, price, price_reduced_date
                                ORDER BY batch_date DESC, CASE WHEN regexp_full_match(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_extract(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?', 0), 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST,
                                         prop_status ASC NULLS LAST, last_update ASC NULLS LAST) AS rn
      FROM (SELECT unnest(agents) AS ag, office, property_id, list_date, price, price_reduced_date, prop_status,
                   last_update, batch_date FROM listings))
WHERE rn = 1
