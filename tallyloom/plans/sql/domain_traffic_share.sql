-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH p AS (SELECT *, CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END AS bytes, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS rt, h AS host, CASE WHEN (regexp_matches(h, '^\p{L}') AND unicode(h) < 65536) THEN regexp_extract(h, '([^.]*\.)?[^.]*$') END AS domain FROM (SELECT *, CASE WHEN strpos(line, ' ') > 1 THEN split_part(line, ' ', 1) END AS h FROM log_lines)),
c AS (SELECT domain, CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes FROM p
  WHERE domain IS NOT NULL AND bytes IS NOT NULL GROUP BY domain)
SELECT domain, requests, bytes, requests / CAST(sum(requests) OVER () AS DOUBLE) AS request_share,
  CASE WHEN sum(bytes) OVER () <> 0 THEN bytes / CAST(sum(bytes) OVER () AS DOUBLE) END AS byte_share FROM c
