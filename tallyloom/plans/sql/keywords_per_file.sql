-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH l AS (SELECT DISTINCT file, line_no, line FROM text_lines),
w AS (SELECT file, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM l),
c AS (SELECT file, word, count(*)::BIGINT AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos FROM w
  WHERE regexp_matches(word, '^\p{L}') AND unicode(word) < 65536 GROUP BY file, word),
d AS (SELECT word, count(*) AS d FROM c GROUP BY word), n AS (SELECT count(DISTINCT file) AS n FROM text_lines),
s AS (SELECT file, word, cnt, round(cnt * ln(n / d), 6) AS score FROM c JOIN d USING (word), n WHERE d < n)
SELECT file, word, cnt, score, row_number() OVER (PARTITION BY file ORDER BY score DESC, word)::INT AS rank FROM s QUALIFY rank <= 10
