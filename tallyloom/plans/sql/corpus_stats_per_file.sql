-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH l AS (SELECT file, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines),
s AS (SELECT file, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) AS null_lines,
  CAST(count(*) FILTER (WHERE line IS NOT NULL AND len(t) = 0) AS BIGINT) AS empty_lines,
  CAST(coalesce(sum(len(t)), 0) AS BIGINT) AS tokens,
  CAST(coalesce(max((length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g')))), 0) AS BIGINT) AS max_line_units FROM l GROUP BY file),
w AS (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
lw AS (SELECT file, CAST(count(*) AS BIGINT) AS letter_words, CAST(count(DISTINCT word) AS BIGINT) AS distinct_letter_words
  FROM w WHERE (regexp_matches(word, '^\p{L}') AND unicode(word) < 65536) GROUP BY file)
SELECT s.file, n_rows, null_lines, empty_lines, tokens, CAST(coalesce(letter_words, 0) AS BIGINT) AS letter_words,
  CAST(coalesce(distinct_letter_words, 0) AS BIGINT) AS distinct_letter_words, max_line_units
FROM s LEFT JOIN lw USING (file)
