-- Summary statistics of each numeric business column.
WITH v AS (
  SELECT 'latitude' AS column_name, latitude::DOUBLE AS x FROM business
  UNION ALL SELECT 'longitude', longitude::DOUBLE FROM business
  UNION ALL SELECT 'stars', stars::DOUBLE FROM business
  UNION ALL SELECT 'review_count', review_count::DOUBLE FROM business
  UNION ALL SELECT 'is_open', is_open::DOUBLE FROM business)
SELECT column_name AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY column_name
