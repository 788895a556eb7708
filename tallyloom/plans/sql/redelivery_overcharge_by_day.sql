-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH c AS (SELECT line FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY log_id) > 1),
p AS (SELECT CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END AS bytes, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS rt FROM c),
u AS (SELECT CAST(timezone('UTC', rt) AS DATE) AS day, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(count(*) AS BIGINT) AS requests FROM p
  WHERE rt IS NOT NULL AND bytes IS NOT NULL GROUP BY 1)
SELECT day, bytes AS extra_bytes, requests AS extra_requests,
  CAST(bytes AS DOUBLE) / 1073741824.0 * 0.08 + CAST(requests AS DOUBLE) * 0.001 AS extra_cost FROM u
