SELECT last_update, CASE WHEN regexp_full_match(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_extract(regexp_replace(last_update, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?', 0), 'T', ' ') AS TIMESTAMP) END AS ts
FROM (SELECT DISTINCT last_update FROM listings WHERE last_update IS NOT NULL)
