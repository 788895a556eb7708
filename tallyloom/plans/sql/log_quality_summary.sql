-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
SELECT reason, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file) AS BIGINT) AS files
FROM (SELECT file, CASE WHEN line IS NULL THEN 'null_line' WHEN coalesce(strpos(line, ' ') > 1, false) AND (CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END) IS NOT NULL THEN 'ok' WHEN (CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END) IS NOT NULL THEN 'no_host' WHEN coalesce(strpos(line, ' ') > 1, false) THEN 'bad_size' ELSE 'no_host_bad_size' END AS reason FROM log_lines) GROUP BY reason
