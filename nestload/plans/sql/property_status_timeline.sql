WITH steps AS (
  SELECT property_id, batch_date, max(CASE
      WHEN feed = 'list-sold' OR lower(trim(prop_status)) = 'sold' THEN 3
      WHEN lower(trim(prop_status)) = 'pending' THEN 2
      WHEN trim(price_reduced_date) != '' THEN 1 ELSE 0 END) AS step
  FROM listings WHERE property_id IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT *, lag(step) OVER (PARTITION BY property_id ORDER BY batch_date) AS before
  FROM steps QUALIFY before IS NULL OR before != step
)
SELECT property_id, batch_date,
  (['listed', 'reduced', 'pending', 'sold'])[step + 1] AS status,
  (['listed', 'reduced', 'pending', 'sold'])[before + 1] AS previous_status,
  (batch_date - lag(batch_date) OVER (PARTITION BY property_id ORDER BY batch_date))::INT AS days_since_change
FROM changes
