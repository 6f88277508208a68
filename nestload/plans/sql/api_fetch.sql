SELECT r.request_id, CAST(coalesce(a.attempt, 5) AS INTEGER) AS attempts,
       CAST(CASE WHEN a.attempt IS NOT NULL THEN 200 ELSE l.status END AS INTEGER) AS status, a.body
FROM fetch_requests r
LEFT JOIN (SELECT request_id, arg_min(body, attempt) AS body, min(attempt) AS attempt FROM fetch_responses
       WHERE status = 200 AND attempt BETWEEN 1 AND 5 GROUP BY request_id) a USING (request_id)
LEFT JOIN (SELECT request_id, max(status) FILTER (WHERE attempt = 5) AS status FROM fetch_responses GROUP BY request_id) l
  USING (request_id)
