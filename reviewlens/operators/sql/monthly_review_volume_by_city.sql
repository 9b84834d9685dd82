-- Monthly reviews and mean stars per city, with the running total.
WITH bc AS (SELECT DISTINCT business_id, city FROM business WHERE business_id IS NOT NULL),
     m AS (
  SELECT bc.city, date_trunc('month', r.date)::DATE AS month, count(*) AS reviews, avg(r.stars) AS mean_stars
  FROM review r JOIN bc ON r.business_id = bc.business_id
  WHERE r.date IS NOT NULL
  GROUP BY bc.city, date_trunc('month', r.date)::DATE)
SELECT city, month, reviews, mean_stars,
       sum(reviews) OVER (PARTITION BY city ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS cumulative_reviews
FROM m
