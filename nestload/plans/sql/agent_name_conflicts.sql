SELECT agent_id, list_sort(list(name)) AS names, CAST(count(*) AS INTEGER) AS n_names,
       CAST(count(DISTINCT lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')))
            AS INTEGER) AS n_normalised
FROM (SELECT DISTINCT ag.id AS agent_id, ag.name AS name FROM (SELECT unnest(agents) AS ag FROM listings)
      WHERE ag.id IS NOT NULL AND ag.name IS NOT NULL)
GROUP BY agent_id
HAVING count(*) >= 2
