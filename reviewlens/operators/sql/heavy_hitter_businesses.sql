-- Businesses holding at least 1% of the reviews that name a business, with exact counts.
WITH c AS (SELECT business_id, count(*)::DOUBLE AS n FROM review WHERE business_id IS NOT NULL GROUP BY business_id),
     t AS (SELECT sum(n) AS total FROM c)
SELECT business_id, n AS reviews_estimate, n / total AS share FROM c, t WHERE n >= 0.01 * total
