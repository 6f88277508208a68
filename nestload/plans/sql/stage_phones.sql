SELECT DISTINCT office_id, ph.number AS number, ph."primary" AS "primary", ph.type AS type
FROM (SELECT office.id AS office_id, unnest(office.phones) AS ph FROM listings WHERE len(agents) > 0)
WHERE ph.number IS NOT NULL
