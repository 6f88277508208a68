WITH l AS (SELECT feed, batch_date, CASE WHEN regexp_full_match(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_extract(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?', 0), 'T', ' ') AS TIMESTAMP) END AS ts FROM listings),
c AS (SELECT b.feed, b.batch_date,
             (SELECT max(r.started_at) FROM run_log r
               WHERE r.state = 'success' AND r.endpoint = b.feed AND r.logical_date < b.batch_date) AS cutoff
      FROM (SELECT DISTINCT feed, batch_date FROM listings) b)
SELECT l.feed, l.batch_date, count(*) AS "rows",
       count(*) FILTER (WHERE (c.cutoff IS NULL AND l.ts IS NOT NULL) OR l.ts > c.cutoff) AS kept,
       count(*) FILTER (WHERE l.ts = c.cutoff) AS at_cutoff,
       count(*) FILTER (WHERE l.ts IS NULL) AS unparsed,
       max(c.cutoff) AS cutoff
FROM l JOIN c ON l.feed = c.feed AND l.batch_date = c.batch_date
GROUP BY l.feed, l.batch_date
