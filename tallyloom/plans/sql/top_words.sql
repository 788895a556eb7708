-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
c AS (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM w WHERE (regexp_matches(word, '^\p{L}') AND unicode(word) < 65536) GROUP BY word)
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank FROM c ORDER BY rank LIMIT 100
