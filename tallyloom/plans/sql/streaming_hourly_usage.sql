-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH p AS (SELECT received_at, date_trunc('hour', timezone('UTC', rt)) AS hour_start, bytes FROM (SELECT *, CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END AS bytes, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS rt, h AS host, CASE WHEN (regexp_matches(h, '^\p{L}') AND unicode(h) < 65536) THEN regexp_extract(h, '([^.]*\.)?[^.]*$') END AS domain FROM (SELECT *, CASE WHEN strpos(line, ' ') > 1 THEN split_part(line, ' ', 1) END AS h FROM log_lines)) WHERE rt IS NOT NULL AND bytes IS NOT NULL),
f AS (SELECT *, epoch_us(received_at) > epoch_us(hour_start) + CAST(3 * 3600 AS BIGINT) * 1000000 AS late FROM p)
SELECT hour_start, CAST(coalesce(sum(bytes) FILTER (WHERE NOT late), 0) AS BIGINT) AS bytes,
  CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines
FROM f GROUP BY hour_start
