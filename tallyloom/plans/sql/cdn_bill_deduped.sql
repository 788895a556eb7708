-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH u AS (SELECT CAST(coalesce(sum(b), 0) AS BIGINT) AS bytes, CAST(count(b) AS BIGINT) AS requests
  FROM (SELECT CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END AS b FROM (SELECT * FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY log_id) = 1))) SELECT bytes, requests, CAST(bytes AS DOUBLE) / 1073741824.0 AS total_gb, CAST(bytes AS DOUBLE) / 1073741824.0 * 0.08 AS data_cost, CAST(requests AS DOUBLE) * 0.001 AS request_cost, CAST(bytes AS DOUBLE) / 1073741824.0 * 0.08 + CAST(requests AS DOUBLE) * 0.001 AS total_cost FROM u
