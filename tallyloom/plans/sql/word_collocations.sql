-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines QUALIFY row_number() OVER (PARTITION BY file, line_no) = 1),
p AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM t WHERE len(t) > 1),
c AS (SELECT p[1] AS w1, p[2] AS w2, count(*)::DOUBLE AS k FROM p
  WHERE regexp_matches(p[1], '^\p{L}') AND unicode(p[1]) < 65536 AND regexp_matches(p[2], '^\p{L}') AND unicode(p[2]) < 65536 GROUP BY ALL),
s AS (SELECT *, sum(k) OVER (PARTITION BY w1) AS a, sum(k) OVER (PARTITION BY w2) AS b, sum(k) OVER () AS n FROM c),
o AS (SELECT *, [k, a - k, b - k, n - a - b + k] AS seen, [a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n] AS usual FROM s WHERE k > 1 AND k > a * b / n),
r AS (SELECT w1, w2, k::BIGINT AS cnt, round(2 * list_sum([CASE WHEN seen[i] > 0 THEN seen[i] * ln(seen[i] / usual[i]) ELSE 0 END FOR i IN [1, 2, 3, 4]]), 3) AS score FROM o)
SELECT *, row_number() OVER (ORDER BY score DESC, w1, w2)::INTEGER AS rank FROM r ORDER BY rank LIMIT 100
