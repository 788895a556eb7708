-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH t AS (WITH p AS (SELECT file, line_no, ok, CASE WHEN ok THEN f[1] END AS metric, CASE WHEN ok THEN TRY_CAST(f[2] AS DOUBLE) END AS value FROM (SELECT file, line_no, line, f, len(f) = 2 AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok FROM (SELECT file, line_no, line, CASE WHEN regexp_replace(line, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') END AS f FROM totals_lines)))
SELECT file, bool_and(ok) AS ok,
  coalesce(arg_max(value, line_no) FILTER (WHERE metric = 'bytes'), 0.0) AS b,
  coalesce(arg_max(value, line_no) FILTER (WHERE metric = 'requests'), 0.0) AS r FROM p GROUP BY file), u AS (SELECT file, ok, CASE WHEN ok THEN b END AS bytes, CASE WHEN ok THEN r END AS requests FROM t)
SELECT file, ok, bytes, requests, CAST(bytes AS DOUBLE) / 1073741824.0 AS total_gb, CAST(bytes AS DOUBLE) / 1073741824.0 * 0.08 AS data_cost, CAST(requests AS DOUBLE) * 0.001 AS request_cost, CAST(bytes AS DOUBLE) / 1073741824.0 * 0.08 + CAST(requests AS DOUBLE) * 0.001 AS total_cost FROM u
