WITH acc AS (SELECT request_id, arg_min(body, attempt) AS body FROM fetch_responses
             WHERE status = 200 AND attempt BETWEEN 1 AND 5 GROUP BY request_id),
docs AS (SELECT a.request_id, r.endpoint, r.batch_date, a.body FROM acc a JOIN fetch_requests r USING (request_id)
         WHERE a.body IS NOT NULL),
recs AS (SELECT request_id, endpoint, batch_date, body, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS rec
         FROM (SELECT *, CAST(json_extract(body, '$.properties') AS JSON[]) AS arr FROM docs
               WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.properties') = 'ARRAY')),
keys AS (SELECT batch_date, unnest(json_keys(rec)) AS field FROM recs WHERE json_type(rec) = 'OBJECT')
SELECT field, count(*) AS n_records, min(batch_date) AS first_batch_date
FROM keys WHERE field NOT IN ('address', 'agents', 'baths', 'baths_full', 'baths_half', 'beds', 'branding', 'broker', 'building_size', 'client_display_flags', 'data_source_name', 'fingerprint', 'garage', 'is_new_construction', 'last_update', 'list_date', 'lead_forms', 'list_tracking', 'listing_id', 'listing_provider_url', 'lising_status', 'lot_size', 'mls', 'office', 'page_no', 'photo_count', 'photos', 'price', 'price_reduced_date', 'products', 'prop_status', 'prop_type', 'prop_sub_type', 'property_id', 'rank', 'raw', 'rdc_app_url', 'rdc_web_url', 'sold_history', 'source', 'tax_history', 'thumbnail', 'virtual_tour', 'year_built')
GROUP BY field
