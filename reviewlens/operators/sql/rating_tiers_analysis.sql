-- Each city by listed-rating tier: businesses, reviews and observed ratings.
WITH tiered AS (
  SELECT *,
         CASE WHEN stars >= 4.5 THEN 'Excellent (4.5+)' WHEN stars >= 4.0 THEN 'Very Good (4.0-4.4)'
              WHEN stars >= 3.5 THEN 'Good (3.5-3.9)' WHEN stars >= 3.0 THEN 'Average (3.0-3.4)'
              ELSE 'Below Average (<3.0)' END AS rating_tier,
         CASE WHEN stars >= 4.5 THEN 1 WHEN stars >= 4.0 THEN 2 WHEN stars >= 3.5 THEN 3
              WHEN stars >= 3.0 THEN 4 ELSE 5 END AS tier_rank
  FROM business)
SELECT b.city, b.rating_tier,
       count(DISTINCT b.business_id) AS business_count,
       count(r.review_id) AS total_reviews,
       avg(r.stars) AS avg_review_rating,
       avg(b.review_count::DOUBLE) AS avg_review_count
FROM tiered b JOIN review r ON b.business_id = r.business_id
GROUP BY b.city, b.rating_tier, b.tier_rank
HAVING count(r.review_id) >= 10
ORDER BY b.city ASC NULLS LAST, b.tier_rank
