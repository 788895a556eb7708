-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH w AS (SELECT CASE WHEN file LIKE '%/%/%' THEN split_part(file, '/', 2) ELSE '' END AS collection, lang,
  unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines LEFT JOIN text_files USING (file))
SELECT collection, lang, word, count(*)::BIGINT AS cnt FROM w WHERE regexp_matches(word, '^\p{L}') AND unicode(word) < 65536 GROUP BY ALL
