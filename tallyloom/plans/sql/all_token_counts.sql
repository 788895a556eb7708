-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
SELECT word AS token, CAST(count(*) AS BIGINT) AS cnt FROM w GROUP BY word
