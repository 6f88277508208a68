WITH r AS (SELECT office.id AS office_id, count(*) AS n_rows, count(DISTINCT property_id) AS n_properties
           FROM listings GROUP BY office.id),
a AS (SELECT office_id, count(DISTINCT ag.id) AS n_agents
      FROM (SELECT office.id AS office_id, unnest(agents) AS ag FROM listings) GROUP BY office_id),
t AS (SELECT count(*) AS total FROM listings)
SELECT r.office_id, r.n_rows, r.n_properties, coalesce(a.n_agents, 0) AS n_agents, r.n_rows / t.total AS row_share
FROM r LEFT JOIN a ON r.office_id IS NOT DISTINCT FROM a.office_id CROSS JOIN t
