-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
SELECT day, bytes, requests, CAST(bytes AS DOUBLE) / 1073741824.0 AS total_gb, CAST(bytes AS DOUBLE) / 1073741824.0 * 0.08 AS data_cost, CAST(requests AS DOUBLE) * 0.001 AS request_cost, CAST(bytes AS DOUBLE) / 1073741824.0 * 0.08 + CAST(requests AS DOUBLE) * 0.001 AS total_cost FROM (SELECT CAST(timezone('UTC', rt) AS DATE) AS day, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(count(*) AS BIGINT) AS requests FROM (SELECT *, CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END AS bytes, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS rt, h AS host, CASE WHEN (regexp_matches(h, '^\p{L}') AND unicode(h) < 65536) THEN regexp_extract(h, '([^.]*\.)?[^.]*$') END AS domain FROM (SELECT *, CASE WHEN strpos(line, ' ') > 1 THEN split_part(line, ' ', 1) END AS h FROM log_lines))
  WHERE rt IS NOT NULL AND bytes IS NOT NULL GROUP BY 1)
