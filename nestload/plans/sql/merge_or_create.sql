WITH m AS (SELECT mls.abbreviation AS abbreviation, mls.id AS mls_id, mls.name AS name, mls.plan_id AS plan_id,
             mls.type AS type, CASE WHEN regexp_full_match(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_extract(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?', 0), 'T', ' ') AS TIMESTAMP) END AS ts, batch_date
      FROM (SELECT mls, last_update, batch_date, unnest(agents) AS ag FROM listings) WHERE mls.id IS NOT NULL),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mls_id ORDER BY ts DESC NULLS LAST, abbreviation ASC NULLS LAST,
                 mls_id ASC NULLS LAST, name ASC NULLS LAST, plan_id ASC NULLS LAST, type ASC NULLS LAST) AS rn FROM m WHERE batch_date < DATE '2022-04-15') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mls_id ORDER BY ts DESC NULLS LAST, abbreviation ASC NULLS LAST,
                 mls_id ASC NULLS LAST, name ASC NULLS LAST, plan_id ASC NULLS LAST, type ASC NULLS LAST) AS rn FROM m WHERE batch_date >= DATE '2022-04-15') WHERE rn = 1)
SELECT abbreviation, mls_id, name, plan_id, type FROM b
UNION ALL
SELECT abbreviation, mls_id, name, plan_id, type FROM a WHERE mls_id NOT IN (SELECT mls_id FROM b)
