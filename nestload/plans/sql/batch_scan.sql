SELECT r.request_id, a.body
FROM fetch_requests r JOIN (SELECT request_id, arg_min(body, attempt) AS body, min(attempt) AS attempt FROM fetch_responses
       WHERE status = 200 AND attempt BETWEEN 1 AND 5 GROUP BY request_id) a USING (request_id)
WHERE a.body IS NOT NULL AND r.batch_date = DATE '2022-04-15' AND r.endpoint = 'list-for-sale'
