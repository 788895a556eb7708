-- Reference SQL (DuckDB) for the query of the same name, over views named after the tables.
WITH lines AS (SELECT file, received_at, split_part(line, ' ', -1) AS f FROM log_lines QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY received_at, log_id) = 1),
sized AS (SELECT *, CASE WHEN f = '-' THEN 0::BIGINT WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS bytes FROM lines),
booked AS (SELECT distribution, day, greatest(day + 1, ((received_at AT TIME ZONE 'UTC') - INTERVAL 2 HOUR)::DATE + 1) AS booked_on, bytes
  FROM sized JOIN log_files USING (file) WHERE distribution IS NOT NULL AND bytes IS NOT NULL)
SELECT distribution, day, booked_on, sum(bytes)::BIGINT, count(*), sum(bytes) / 1073741824.0 * 0.08 + count(*) * 0.001 FROM booked GROUP BY ALL
