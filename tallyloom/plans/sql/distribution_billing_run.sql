-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH lines AS (SELECT file, line, split_part(line, ' ', -1) AS f,
  epoch(try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS t
  FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY log_id) = 1),
sized AS (SELECT *, CASE WHEN f = '-' THEN 0::BIGINT WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS bytes FROM lines),
u AS (SELECT distribution, sum(bytes)::DOUBLE / 1073741824.0 AS gb, count(*)::DOUBLE AS n
  FROM sized JOIN log_files USING (file) WHERE distribution IS NOT NULL AND bytes IS NOT NULL GROUP BY distribution)
SELECT distribution, i::INT AS line_no, CASE i
  WHEN 1 THEN 'Total GB transferred: ' || printf('%.2f', gb) || ' GB'
  WHEN 2 THEN 'Price for data transferred: ' || printf('%.2f', gb * 0.08) || ' EUR'
  WHEN 3 THEN 'Total requests made: ' || printf('%.0f', n)
  WHEN 4 THEN 'Price for requests: ' || printf('%.2f', n * 0.001) || ' EUR'
  ELSE 'Total CDN cost: ' || printf('%.2f', gb * 0.08 + n * 0.001) || ' EUR' END AS line
FROM u, range(1, 6) AS r(i)
