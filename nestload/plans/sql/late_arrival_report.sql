SELECT feed, batch_date, count(*) AS "rows",
       count(*) FILTER (WHERE CAST(arrived_at AS DATE) - batch_date > 1) AS late_rows,
       CAST(max(CAST(arrived_at AS DATE) - batch_date) AS INTEGER) AS max_days_late
FROM listings
GROUP BY feed, batch_date
