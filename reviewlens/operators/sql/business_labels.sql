-- Primary category, listed-rating tier and observed-rating category of every business row.
WITH means AS (SELECT business_id, avg(stars) AS m FROM review WHERE business_id IS NOT NULL GROUP BY business_id)
SELECT b.business_id,
       CASE WHEN b.categories IS NOT NULL AND b.categories <> ''
            THEN trim(split_part(b.categories, ',', 1), ' ') ELSE 'Unknown' END AS primary_category,
       CASE WHEN b.stars >= 4.5 THEN 'Excellent (4.5+)' WHEN b.stars >= 4.0 THEN 'Very Good (4.0-4.4)'
            WHEN b.stars >= 3.5 THEN 'Good (3.5-3.9)' WHEN b.stars >= 3.0 THEN 'Average (3.0-3.4)'
            ELSE 'Below Average (<3.0)' END AS rating_tier,
       m.m AS mean_review_stars,
       CASE WHEN m.m >= 4.5 THEN 'Excellent' WHEN m.m >= 4.0 THEN 'Very Good'
            WHEN m.m >= 3.5 THEN 'Good' ELSE 'Average' END AS rating_category
FROM business b LEFT JOIN means m ON b.business_id = m.business_id
