WITH acc AS (SELECT request_id, arg_min(body, attempt) AS body FROM fetch_responses
             WHERE status = 200 AND attempt BETWEEN 1 AND 5 GROUP BY request_id),
docs AS (SELECT a.request_id, r.endpoint, r.batch_date, a.body FROM acc a JOIN fetch_requests r USING (request_id)
         WHERE a.body IS NOT NULL),
recs AS (SELECT request_id, endpoint, batch_date, body, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS rec
         FROM (SELECT *, CAST(json_extract(body, '$.properties') AS JSON[]) AS arr FROM docs
               WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.properties') = 'ARRAY'))
SELECT request_id, batch_date, replace(endpoint, '-', '_') AS feed,
       CASE WHEN NOT json_valid(body) THEN 'invalid' WHEN json_type(body) = 'OBJECT' THEN 'object'
            WHEN json_type(body) = 'ARRAY' THEN 'array' ELSE 'scalar' END AS kind,
       CAST(CASE WHEN NOT json_valid(body) THEN NULL
                 WHEN json_type(body) = 'OBJECT' THEN
                   CASE WHEN json_type(body, '$.properties') = 'ARRAY' THEN json_array_length(body, '$.properties') END
                 WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END AS INTEGER) AS n_records
FROM docs
