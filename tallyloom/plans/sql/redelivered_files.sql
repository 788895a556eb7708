-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH f AS (SELECT file, line_no, count(*) AS n FROM log_lines GROUP BY file, line_no),
s AS (SELECT file, CAST(max(n) AS BIGINT) AS copies, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows FROM f GROUP BY file),
r AS (SELECT file, min(received_at) AS first_received, max(received_at) AS last_received FROM log_lines GROUP BY file)
SELECT s.file, copies, extra_rows, first_received, last_received FROM s JOIN r USING (file) WHERE copies > 1
