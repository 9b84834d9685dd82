-- Primary categories with the most reviews across city and category pairs.
SELECT primary_category, sum(business_count)::BIGINT AS business_count,
       sum(total_reviews)::BIGINT AS total_reviews, avg(avg_business_rating) AS avg_business_rating
FROM category_analysis WHERE primary_category IS NOT NULL GROUP BY primary_category
ORDER BY total_reviews DESC, primary_category ASC LIMIT 10
