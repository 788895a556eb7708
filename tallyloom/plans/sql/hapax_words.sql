-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
SELECT word FROM w WHERE (regexp_matches(word, '^\p{L}') AND unicode(word) < 65536) GROUP BY word HAVING count(*) = 1
