-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH lines AS (SELECT file, line, split_part(line, ' ', -1) AS f,
  epoch(try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS t
  FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY log_id) = 1),
sized AS (SELECT *, CASE WHEN f = '-' THEN 0::BIGINT WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS bytes FROM lines),
u AS (SELECT file, sum(bytes) AS bytes, count(bytes) AS requests FROM sized GROUP BY file),
l AS (SELECT distribution, day, coalesce(sum(bytes), 0)::BIGINT AS b, coalesce(sum(requests), 0)::BIGINT AS r, count(*) FILTER (u.file IS NULL) AS missing
  FROM log_files LEFT JOIN u USING (file) WHERE distribution IS NOT NULL GROUP BY ALL),
c AS (SELECT distribution, day, sum(bytes)::BIGINT AS b, sum(requests)::BIGINT AS r FROM billed_usage GROUP BY ALL),
j AS (SELECT distribution, day, coalesce(l.b, 0) AS lb, coalesce(l.r, 0) AS lr, coalesce(c.b, 0) AS cb, coalesce(c.r, 0) AS cr, coalesce(missing, 0) AS missing
  FROM l FULL JOIN c USING (distribution, day))
SELECT distribution, day, lb, lr, cb, cr, (cb - lb) / 1073741824.0 * 0.08 + (cr - lr) * 0.001 AS cost_gap, missing FROM j
