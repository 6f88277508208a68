SELECT DISTINCT mls.abbreviation AS abbreviation, mls.id AS mls_id, mls.name AS name, mls.plan_id AS plan_id,
       mls.type AS type
FROM listings
WHERE len(agents) > 0 AND mls.id IS NOT NULL
