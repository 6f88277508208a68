SELECT DISTINCT ag.advertiser_id AS advertiser_id, ag.id AS agent_id, ag.name AS name,
       ag.photo.href AS photo_href, ag."primary" AS "primary"
FROM (SELECT unnest(agents) AS ag FROM listings)
WHERE ag.id IS NOT NULL AND ag.name IS NOT NULL
