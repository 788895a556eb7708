-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
SELECT log_id, file, line_no, received_at, line FROM (SELECT * FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY log_id) = 1)
