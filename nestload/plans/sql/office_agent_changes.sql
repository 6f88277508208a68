WITH agents AS (
  SELECT DISTINCT unnest(agents).id AS agent_id, batch_date, office.id AS office_id
  FROM listing_contacts WHERE office.id IS NOT NULL
), days AS (
  SELECT agent_id, batch_date, list(office_id ORDER BY office_id) AS offices
  FROM agents WHERE agent_id IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT *, lag(batch_date) OVER w AS previous_date, lag(offices) OVER w AS previous_offices
  FROM days WINDOW w AS (PARTITION BY agent_id ORDER BY batch_date)
)
SELECT a.agent_id, a.batch_date, a.office_id, c.previous_date, c.previous_offices
FROM agents a JOIN compared c USING (agent_id, batch_date)
WHERE c.previous_date IS NOT NULL AND NOT list_contains(c.previous_offices, a.office_id)
