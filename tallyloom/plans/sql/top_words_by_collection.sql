-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH t AS (SELECT CASE WHEN len(string_split(file, '/')) >= 3 THEN string_split(file, '/')[2] ELSE '' END AS collection, line FROM text_lines),
w AS (SELECT collection, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM t),
c AS (SELECT collection, word, CAST(count(*) AS BIGINT) AS cnt FROM w WHERE (regexp_matches(word, '^\p{L}') AND unicode(word) < 65536) GROUP BY collection, word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY collection ORDER BY cnt DESC, word) AS INTEGER) AS rank FROM c)
SELECT collection, word, cnt, rank FROM r WHERE rank <= 10
