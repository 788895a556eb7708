-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH d AS (SELECT * FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY log_id) = 1),
p AS (SELECT CASE WHEN (regexp_matches(h, '^\p{L}') AND unicode(h) < 65536) THEN regexp_extract(h, '([^.]*\.)?[^.]*$') END AS domain FROM (SELECT CASE WHEN strpos(line, ' ') > 1 THEN split_part(line, ' ', 1) END AS h FROM d)),
c AS (SELECT domain, CAST(count(*) AS BIGINT) AS cnt FROM p WHERE domain IS NOT NULL GROUP BY domain)
SELECT domain, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, domain) AS INTEGER) AS rank FROM c ORDER BY rank LIMIT 5
