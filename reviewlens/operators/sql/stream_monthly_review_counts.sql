-- Monthly accepted review lines: a line is late when its month ends at or before the latest
-- valid date of earlier drops minus 30 days (what the stream converges to).
WITH
l AS (
  SELECT * FROM raw_lines
  WHERE regexp_full_match(file, 'drop-[^/]*/review-[^/]*\.json')
    AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)),
v AS (
  SELECT *, strptime(json_extract_string(line, '$.date'), '%Y-%m-%d %H:%M:%S') AS d,
         TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) AS s
  FROM l
  WHERE coalesce(json_type(line, '$.review_id') = 'VARCHAR' AND json_extract_string(line, '$.review_id') <> '', false)
    AND coalesce(json_type(line, '$.stars') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) IN (1, 2, 3, 4, 5), false)
    AND coalesce(json_type(line, '$.date') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(line, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(json_extract_string(line, '$.date'), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
, drops AS (SELECT delivered, max(d) AS max_date FROM v GROUP BY delivered),
bounds AS (
  SELECT delivered,
         max(max_date) OVER (ORDER BY delivered ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 30 DAY AS bound
  FROM drops),
tagged AS (
  SELECT v.*, (date_trunc('month', v.d) + INTERVAL 1 MONTH) <= b.bound AS late
  FROM v JOIN bounds b ON v.delivered = b.delivered)
SELECT date_trunc('month', d)::DATE AS month, count(*) AS lines, avg(s) AS mean_stars
FROM tagged WHERE NOT coalesce(late, false)
GROUP BY date_trunc('month', d)::DATE
