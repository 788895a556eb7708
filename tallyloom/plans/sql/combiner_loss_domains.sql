-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH p AS (SELECT file, domain, count(*) AS cnt FROM (SELECT *, CASE WHEN split_part(line, ' ', -1) = '-' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(split_part(line, ' ', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(line, ' ', -1) AS BIGINT) END AS bytes, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS rt, h AS host, CASE WHEN (regexp_matches(h, '^\p{L}') AND unicode(h) < 65536) THEN regexp_extract(h, '([^.]*\.)?[^.]*$') END AS domain FROM (SELECT *, CASE WHEN strpos(line, ' ') > 1 THEN split_part(line, ' ', 1) END AS h FROM log_lines)) WHERE domain IS NOT NULL GROUP BY file, domain),
e AS (SELECT domain, CAST(sum(cnt) AS BIGINT) AS exact_cnt FROM p GROUP BY domain),
kept AS (SELECT domain, cnt FROM p QUALIFY row_number() OVER (PARTITION BY file ORDER BY cnt DESC, domain) <= 5),
m AS (SELECT domain, CAST(sum(cnt) AS BIGINT) AS combined_cnt FROM kept GROUP BY domain),
et AS (SELECT domain FROM e ORDER BY exact_cnt DESC, domain LIMIT 5),
ct AS (SELECT domain FROM m ORDER BY combined_cnt DESC, domain LIMIT 5),
cand AS (SELECT domain FROM et UNION SELECT domain FROM ct)
SELECT cand.domain, CAST(coalesce(exact_cnt, 0) AS BIGINT) AS exact_cnt, CAST(coalesce(combined_cnt, 0) AS BIGINT) AS combined_cnt,
  CAST(coalesce(exact_cnt, 0) - coalesce(combined_cnt, 0) AS BIGINT) AS lost,
  cand.domain IN (SELECT domain FROM et) AS in_exact_top, cand.domain IN (SELECT domain FROM ct) AS in_combined_top
FROM cand LEFT JOIN e USING (domain) LEFT JOIN m USING (domain)
