-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH lines AS (SELECT file, line, split_part(line, ' ', -1) AS f,
  epoch(try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS t
  FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY log_id) = 1),
sized AS (SELECT *, CASE WHEN f = '-' THEN 0::BIGINT WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS bytes FROM lines),
s AS (SELECT distribution, t // 300 AS slot, sum(bytes)::BIGINT AS bytes FROM sized JOIN log_files USING (file)
  WHERE distribution IS NOT NULL AND bytes IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
m AS (SELECT *, date_trunc('month', make_timestamp(slot * 300000000))::DATE AS month FROM s),
k AS (SELECT DISTINCT distribution, month FROM m),
grid AS (SELECT distribution, month, unnest(range(epoch(month)::BIGINT // 300, epoch(month + INTERVAL 1 MONTH)::BIGINT // 300)) AS slot FROM k),
f AS (SELECT g.distribution, g.month, coalesce(m.bytes, 0) AS bytes FROM grid g LEFT JOIN m USING (distribution, slot)),
p AS (SELECT distribution, month, quantile_disc(bytes, 0.95) AS p95_bytes FROM f GROUP BY ALL)
SELECT distribution, month, p95_bytes, max(m.bytes) AS peak_bytes, p95_bytes * 8 / 300 / 1e6 AS p95_mbps
FROM p JOIN m USING (distribution, month) GROUP BY distribution, month, p95_bytes
