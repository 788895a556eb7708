-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH p AS (SELECT log_id, file, line_no, received_at, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS rt FROM log_lines)
SELECT log_id, file, line_no, timezone('UTC', rt) AS request_time, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(rt)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM p WHERE rt IS NOT NULL AND epoch_us(received_at) > epoch_us(date_trunc('hour', timezone('UTC', rt))) + CAST(3 * 3600 AS BIGINT) * 1000000
