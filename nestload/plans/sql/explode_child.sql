SELECT property_id, batch_date, office_id, p.number AS number, p."primary" AS "primary", p.type AS type
FROM (SELECT property_id, batch_date, office.id AS office_id, unnest(office.phones) AS p FROM listings)
