WITH acc AS (SELECT request_id, arg_min(body, attempt) AS body FROM fetch_responses
             WHERE status = 200 AND attempt BETWEEN 1 AND 5 GROUP BY request_id),
docs AS (SELECT a.request_id, r.endpoint, r.batch_date, a.body FROM acc a JOIN fetch_requests r USING (request_id)
         WHERE a.body IS NOT NULL),
recs AS (SELECT request_id, endpoint, batch_date, body, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS rec
         FROM (SELECT *, CAST(json_extract(body, '$.properties') AS JSON[]) AS arr FROM docs
               WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.properties') = 'ARRAY'))
SELECT request_id, CAST(pos AS INTEGER) AS pos, json_extract_string(rec, '$.property_id') AS property_id,
       CASE WHEN json_type(rec, '$.price') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.price') AS BIGINT) END
         AS price
FROM recs
