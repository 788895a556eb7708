-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
SELECT DISTINCT file, line_no, line FROM text_lines
