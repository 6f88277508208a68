SELECT feed, batch_date, count(*) AS "rows", count(DISTINCT property_id) AS properties,
       count(*) FILTER (WHERE agents IS NULL OR len(agents) = 0) AS no_agent_rows,
       coalesce(sum(len(agents)), 0) AS property_rows
FROM listings
GROUP BY feed, batch_date
