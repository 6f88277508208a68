WITH a AS (SELECT ag.advertiser_id AS advertiser_id, ag.id AS agent_id, ag.name AS name, ag.photo.href AS photo_href,
             ag."primary" AS "primary", CASE WHEN regexp_full_match(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_extract(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?', 0), 'T', ' ') AS TIMESTAMP) END AS ts, batch_date
      FROM (SELECT unnest(agents) AS ag, last_update, batch_date FROM listings)
      WHERE ag.id IS NOT NULL AND ag.name IS NOT NULL),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY ts DESC NULLS LAST, advertiser_id ASC NULLS LAST,
                 agent_id ASC NULLS LAST, name ASC NULLS LAST, photo_href ASC NULLS LAST, "primary" ASC NULLS LAST) AS rn FROM a WHERE batch_date < DATE '2022-04-15') WHERE rn = 1),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY ts DESC NULLS LAST, advertiser_id ASC NULLS LAST,
                 agent_id ASC NULLS LAST, name ASC NULLS LAST, photo_href ASC NULLS LAST, "primary" ASC NULLS LAST) AS rn FROM a WHERE batch_date >= DATE '2022-04-15') WHERE rn = 1)
SELECT advertiser_id, agent_id, name, photo_href, "primary" FROM u
UNION ALL
SELECT advertiser_id, agent_id, name, photo_href, "primary" FROM t WHERE agent_id NOT IN (SELECT agent_id FROM u)
