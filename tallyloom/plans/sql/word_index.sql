-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH l AS (SELECT DISTINCT file, line_no, line FROM text_lines),
w AS (SELECT file, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM l),
c AS (SELECT file, word, count(*)::BIGINT AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos FROM w
  WHERE regexp_matches(word, '^\p{L}') AND unicode(word) < 65536 GROUP BY file, word)
SELECT word, file, cnt, line_nos FROM c
