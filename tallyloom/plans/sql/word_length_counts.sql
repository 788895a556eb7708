-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
h AS (SELECT CAST((length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS word_length, CAST(count(*) AS BIGINT) AS cnt FROM w GROUP BY 1)
SELECT k.word_length, CAST(coalesce(h.cnt, 0) AS BIGINT) AS cnt
FROM (VALUES (CAST(3 AS BIGINT)), (CAST(5 AS BIGINT))) AS k(word_length) LEFT JOIN h USING (word_length)
ORDER BY k.word_length
