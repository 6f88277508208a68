SELECT r.run_id, r.endpoint, r.logical_date, r.state,
       (SELECT max(s.started_at) FROM run_log s
         WHERE s.state = 'success' AND s.endpoint = r.endpoint AND s.started_at < r.started_at) AS cutoff
FROM run_log r
