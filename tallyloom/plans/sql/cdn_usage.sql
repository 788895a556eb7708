-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH u AS (SELECT CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, CAST(count(bytes) AS BIGINT) AS requests FROM (SELECT *, CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END AS bytes, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS rt, h AS host, CASE WHEN (regexp_matches(h, '^\p{L}') AND unicode(h) < 65536) THEN regexp_extract(h, '([^.]*\.)?[^.]*$') END AS domain FROM (SELECT *, CASE WHEN strpos(line, ' ') > 1 THEN split_part(line, ' ', 1) END AS h FROM log_lines)))
SELECT 'bytes' AS metric, CAST(bytes AS DOUBLE) AS value FROM u UNION ALL SELECT 'requests', CAST(requests AS DOUBLE) FROM u ORDER BY metric
