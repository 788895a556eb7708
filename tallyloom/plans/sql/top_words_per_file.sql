-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH w AS (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
c AS (SELECT file, word, CAST(count(*) AS BIGINT) AS cnt FROM w WHERE (regexp_matches(word, '^\p{L}') AND unicode(word) < 65536) GROUP BY file, word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file ORDER BY cnt DESC, word) AS INTEGER) AS rank FROM c)
SELECT file, word, cnt, rank FROM r WHERE rank <= 10
