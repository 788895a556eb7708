-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
c AS (SELECT word AS token, CAST((length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS INTEGER) AS token_length, CAST(count(*) AS BIGINT) AS cnt FROM w GROUP BY word)
SELECT token, token_length, cnt, CAST(row_number() OVER (ORDER BY token_length DESC, token) AS INTEGER) AS rank FROM c ORDER BY rank LIMIT 20
