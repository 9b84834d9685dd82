-- City and primary category pairs by businesses, reviews and ratings.
WITH listed AS (
  SELECT *, trim(split_part(categories, ',', 1), ' ') AS primary_category
  FROM business WHERE categories IS NOT NULL AND categories <> '')
SELECT b.city, b.primary_category,
       count(DISTINCT b.business_id) AS business_count,
       count(r.review_id) AS total_reviews,
       avg(b.stars) AS avg_business_rating,
       avg(r.stars) AS avg_review_rating,
       avg(b.review_count::DOUBLE) AS avg_review_count
FROM listed b JOIN review r ON b.business_id = r.business_id
GROUP BY b.city, b.primary_category
HAVING count(r.review_id) >= 20
ORDER BY total_reviews DESC, avg_review_rating DESC NULLS FIRST, b.city ASC NULLS LAST,
         b.primary_category ASC NULLS LAST
LIMIT 100
