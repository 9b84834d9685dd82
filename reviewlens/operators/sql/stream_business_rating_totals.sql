-- Per-business totals over the whole review table (what the stream converges to).
SELECT business_id, count(review_id) AS reviews, count(stars) AS rated,
       coalesce(sum(stars), 0.0) AS stars_sum,
       CASE WHEN count(stars) > 0 THEN sum(stars) / count(stars) END AS mean_stars
FROM review WHERE business_id IS NOT NULL GROUP BY business_id
