-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH w AS (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
c AS (SELECT file, word, count(*) AS cnt FROM w WHERE (regexp_matches(word, '^\p{L}') AND unicode(word) < 65536) GROUP BY file, word),
k AS (SELECT word, cnt FROM c QUALIFY row_number() OVER (PARTITION BY file ORDER BY cnt DESC, word) <= 100),
s AS (SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM k GROUP BY word)
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank FROM s ORDER BY rank LIMIT 100
