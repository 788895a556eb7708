-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH p AS (SELECT file, word, count(*) AS cnt FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines) WHERE (regexp_matches(word, '^\p{L}') AND unicode(word) < 65536) GROUP BY file, word),
e AS (SELECT word, CAST(sum(cnt) AS BIGINT) AS exact_cnt FROM p GROUP BY word),
kept AS (SELECT word, cnt FROM p QUALIFY row_number() OVER (PARTITION BY file ORDER BY cnt DESC, word) <= 100),
m AS (SELECT word, CAST(sum(cnt) AS BIGINT) AS combined_cnt FROM kept GROUP BY word),
et AS (SELECT word FROM e ORDER BY exact_cnt DESC, word LIMIT 100),
ct AS (SELECT word FROM m ORDER BY combined_cnt DESC, word LIMIT 100),
cand AS (SELECT word FROM et UNION SELECT word FROM ct)
SELECT cand.word, CAST(coalesce(exact_cnt, 0) AS BIGINT) AS exact_cnt, CAST(coalesce(combined_cnt, 0) AS BIGINT) AS combined_cnt,
  CAST(coalesce(exact_cnt, 0) - coalesce(combined_cnt, 0) AS BIGINT) AS lost,
  cand.word IN (SELECT word FROM et) AS in_exact_top, cand.word IN (SELECT word FROM ct) AS in_combined_top
FROM cand LEFT JOIN e USING (word) LEFT JOIN m USING (word)
