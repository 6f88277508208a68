SELECT DISTINCT strftime(batch_date, '%Y-%m-%d') AS batch_date_text, replace(endpoint, '-', '_') AS feed
FROM fetch_requests
