SELECT p.feed, p.day::DATE AS batch_date, count(l.feed) AS "rows", count(l.feed) > 0 AS written
FROM (SELECT unnest(['list-sold', 'list-for-rent', 'list-for-sale']) AS feed, day
      FROM generate_series(DATE '2022-04-01', DATE '2022-04-29', INTERVAL 1 DAY) days(day)) p
LEFT JOIN listings l ON l.feed = p.feed AND l.batch_date = p.day::DATE
GROUP BY ALL
