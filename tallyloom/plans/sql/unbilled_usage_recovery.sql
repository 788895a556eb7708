-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH lines AS (SELECT file, line, split_part(line, ' ', -1) AS f FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY log_id) = 1),
sized AS (SELECT file, regexp_extract(line, '^[^"]*"[^"]*"[ \t\r\n\f]+[0-9]{3}[ \t\r\n\f]+(-|[+-]?[0-9]+)([ \t\r\n\f]|\z)', 1) AS s
  FROM lines WHERE NOT regexp_full_match(f, '-|[+-]?[0-9]+')),
u AS (SELECT file, CASE WHEN s = '-' THEN 0::BIGINT ELSE TRY_CAST(s AS BIGINT) END AS bytes FROM sized)
SELECT distribution, day, count(*), sum(bytes)::BIGINT, sum(bytes) / 1073741824.0 * 0.08 + count(*) * 0.001
FROM u JOIN log_files USING (file) WHERE bytes IS NOT NULL AND distribution IS NOT NULL GROUP BY ALL
