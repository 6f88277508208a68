WITH d AS (
  SELECT property_id, batch_date, count(*) AS n_rows,
         list_sort(list_distinct(list({'price': price, 'prop_status': prop_status}))) AS state
  FROM listings WHERE property_id IS NOT NULL GROUP BY property_id, batch_date),
w AS (SELECT *, lag(state) OVER (PARTITION BY property_id ORDER BY batch_date) AS prev,
             row_number() OVER (PARTITION BY property_id ORDER BY batch_date) AS k FROM d)
SELECT property_id, batch_date, n_rows,
       CASE WHEN k = 1 THEN 'new' WHEN prev IS NOT DISTINCT FROM state THEN 'unchanged' ELSE 'changed' END AS change
FROM w
