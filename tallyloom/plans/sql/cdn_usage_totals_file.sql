-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH u AS (SELECT CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, CAST(count(bytes) AS BIGINT) AS requests FROM (SELECT *, CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END AS bytes, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS rt, h AS host, CASE WHEN (regexp_matches(h, '^\p{L}') AND unicode(h) < 65536) THEN regexp_extract(h, '([^.]*\.)?[^.]*$') END AS domain FROM (SELECT *, CASE WHEN strpos(line, ' ') > 1 THEN split_part(line, ' ', 1) END AS h FROM log_lines)))
SELECT 1 AS line_no, 'bytes' || chr(9) || CASE WHEN CAST(bytes AS DOUBLE) = 0 THEN '0.0' WHEN abs(CAST(bytes AS DOUBLE)) < 10000000 THEN CAST(CAST(bytes AS DOUBLE) AS VARCHAR) ELSE left(rtrim(split_part(CAST(CAST(bytes AS DOUBLE) AS VARCHAR), '.', 1) || split_part(CAST(CAST(bytes AS DOUBLE) AS VARCHAR), '.', 2), '0'), 1) || '.' || CASE WHEN length(rtrim(split_part(CAST(CAST(bytes AS DOUBLE) AS VARCHAR), '.', 1) || split_part(CAST(CAST(bytes AS DOUBLE) AS VARCHAR), '.', 2), '0')) > 1 THEN substr(rtrim(split_part(CAST(CAST(bytes AS DOUBLE) AS VARCHAR), '.', 1) || split_part(CAST(CAST(bytes AS DOUBLE) AS VARCHAR), '.', 2), '0'), 2) ELSE '0' END || 'E' || CAST(length(split_part(CAST(CAST(bytes AS DOUBLE) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) END AS line FROM u
UNION ALL SELECT 2, 'requests' || chr(9) || CASE WHEN CAST(requests AS DOUBLE) = 0 THEN '0.0' WHEN abs(CAST(requests AS DOUBLE)) < 10000000 THEN CAST(CAST(requests AS DOUBLE) AS VARCHAR) ELSE left(rtrim(split_part(CAST(CAST(requests AS DOUBLE) AS VARCHAR), '.', 1) || split_part(CAST(CAST(requests AS DOUBLE) AS VARCHAR), '.', 2), '0'), 1) || '.' || CASE WHEN length(rtrim(split_part(CAST(CAST(requests AS DOUBLE) AS VARCHAR), '.', 1) || split_part(CAST(CAST(requests AS DOUBLE) AS VARCHAR), '.', 2), '0')) > 1 THEN substr(rtrim(split_part(CAST(CAST(requests AS DOUBLE) AS VARCHAR), '.', 1) || split_part(CAST(CAST(requests AS DOUBLE) AS VARCHAR), '.', 2), '0'), 2) ELSE '0' END || 'E' || CAST(length(split_part(CAST(CAST(requests AS DOUBLE) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) END FROM u ORDER BY line_no
