WITH acc AS (SELECT request_id, arg_min(body, attempt) AS body FROM fetch_responses
             WHERE status = 200 AND attempt BETWEEN 1 AND 5 GROUP BY request_id),
docs AS (SELECT a.request_id, r.endpoint, r.batch_date, a.body FROM acc a JOIN fetch_requests r USING (request_id)
         WHERE a.body IS NOT NULL),
recs AS (SELECT request_id, endpoint, batch_date, body, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS rec
         FROM (SELECT *, CAST(json_extract(body, '$.properties') AS JSON[]) AS arr FROM docs
               WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.properties') = 'ARRAY')),
surv AS (SELECT request_id, body, pos, json_extract_string(rec, '$.property_id') AS property_id FROM recs
         WHERE CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.last_update'), '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_extract(regexp_replace(json_extract_string(rec, '$.last_update'), '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?', 0), 'T', ' ') AS TIMESTAMP) END IS NOT NULL)
SELECT request_id, CAST(count(*) AS INTEGER) AS n_records, list(property_id ORDER BY pos) AS property_ids,
       json_extract_string(any_value(body), '$.meta.build') AS meta_build
FROM surv GROUP BY request_id
