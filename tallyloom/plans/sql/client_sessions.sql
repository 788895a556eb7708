-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH lines AS (SELECT file, line, split_part(line, ' ', -1) AS f,
  epoch(try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS t
  FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY log_id) = 1),
sized AS (SELECT *, CASE WHEN f = '-' THEN 0::BIGINT WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS bytes FROM lines),
r AS (SELECT split_part(line, ' ', 1) AS host, t, coalesce(bytes, 0) AS bytes FROM sized WHERE strpos(line, ' ') > 1 AND t IS NOT NULL),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY host ORDER BY t) > 1800, true)::INT AS fresh FROM r),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY host ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT host, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end,
  count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes FROM s GROUP BY host, n
