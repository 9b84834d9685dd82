-- Yearly mean stars per business and the change from its previous reviewed year.
WITH y AS (
  SELECT business_id, year(date)::INTEGER AS year, count(*) AS reviews, avg(stars) AS mean_stars
  FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND date IS NOT NULL
  GROUP BY business_id, year(date))
SELECT business_id, year, reviews, mean_stars,
       mean_stars - lag(mean_stars) OVER (PARTITION BY business_id ORDER BY year) AS change
FROM y
