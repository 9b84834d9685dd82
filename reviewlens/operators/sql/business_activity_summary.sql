-- Reviews, tips and first and last activity per business.
WITH ids AS (SELECT business_id FROM review WHERE business_id IS NOT NULL
             UNION SELECT business_id FROM tip WHERE business_id IS NOT NULL),
     r AS (SELECT business_id, count(*) AS n, min(date) AS lo, max(date) AS hi FROM review GROUP BY business_id),
     t AS (SELECT business_id, count(*) AS n, sum(compliment_count) AS c, min(date) AS lo, max(date) AS hi
           FROM tip GROUP BY business_id)
SELECT ids.business_id,
       coalesce(r.n, 0) AS reviews, coalesce(t.n, 0) AS tips,
       coalesce(t.c, 0)::BIGINT AS tip_compliments,
       CASE WHEN r.lo IS NULL THEN t.lo WHEN t.lo IS NULL THEN r.lo ELSE least(r.lo, t.lo) END AS first_activity,
       CASE WHEN r.hi IS NULL THEN t.hi WHEN t.hi IS NULL THEN r.hi ELSE greatest(r.hi, t.hi) END AS last_activity
FROM ids LEFT JOIN r ON ids.business_id = r.business_id LEFT JOIN t ON ids.business_id = t.business_id
