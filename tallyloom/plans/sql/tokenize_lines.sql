-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
SELECT file, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token,
  CAST((length(unnest(t)) + length(regexp_replace(unnest(t), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS INTEGER) AS token_length
FROM (SELECT file, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines)
