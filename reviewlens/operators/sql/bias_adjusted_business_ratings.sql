-- Reviewer-adjusted business ratings: ten rounds of alternating business and user offsets,
-- each round written out as two steps (business offsets from the user offsets, then user offsets).
WITH r AS (SELECT user_id, business_id, stars FROM review
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL),
m AS (SELECT avg(stars) AS m FROM r),
u0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS u FROM r),
b1 AS (SELECT r.business_id, sum(r.stars - m.m - u0.u) / (5 + count(*)) AS b
       FROM r JOIN u0 ON r.user_id = u0.user_id CROSS JOIN m GROUP BY r.business_id),
u1 AS (SELECT r.user_id, sum(r.stars - m.m - b1.b) / (5 + count(*)) AS u
       FROM r JOIN b1 ON r.business_id = b1.business_id CROSS JOIN m GROUP BY r.user_id),
b2 AS (SELECT r.business_id, sum(r.stars - m.m - u1.u) / (5 + count(*)) AS b
       FROM r JOIN u1 ON r.user_id = u1.user_id CROSS JOIN m GROUP BY r.business_id),
u2 AS (SELECT r.user_id, sum(r.stars - m.m - b2.b) / (5 + count(*)) AS u
       FROM r JOIN b2 ON r.business_id = b2.business_id CROSS JOIN m GROUP BY r.user_id),
b3 AS (SELECT r.business_id, sum(r.stars - m.m - u2.u) / (5 + count(*)) AS b
       FROM r JOIN u2 ON r.user_id = u2.user_id CROSS JOIN m GROUP BY r.business_id),
u3 AS (SELECT r.user_id, sum(r.stars - m.m - b3.b) / (5 + count(*)) AS u
       FROM r JOIN b3 ON r.business_id = b3.business_id CROSS JOIN m GROUP BY r.user_id),
b4 AS (SELECT r.business_id, sum(r.stars - m.m - u3.u) / (5 + count(*)) AS b
       FROM r JOIN u3 ON r.user_id = u3.user_id CROSS JOIN m GROUP BY r.business_id),
u4 AS (SELECT r.user_id, sum(r.stars - m.m - b4.b) / (5 + count(*)) AS u
       FROM r JOIN b4 ON r.business_id = b4.business_id CROSS JOIN m GROUP BY r.user_id),
b5 AS (SELECT r.business_id, sum(r.stars - m.m - u4.u) / (5 + count(*)) AS b
       FROM r JOIN u4 ON r.user_id = u4.user_id CROSS JOIN m GROUP BY r.business_id),
u5 AS (SELECT r.user_id, sum(r.stars - m.m - b5.b) / (5 + count(*)) AS u
       FROM r JOIN b5 ON r.business_id = b5.business_id CROSS JOIN m GROUP BY r.user_id),
b6 AS (SELECT r.business_id, sum(r.stars - m.m - u5.u) / (5 + count(*)) AS b
       FROM r JOIN u5 ON r.user_id = u5.user_id CROSS JOIN m GROUP BY r.business_id),
u6 AS (SELECT r.user_id, sum(r.stars - m.m - b6.b) / (5 + count(*)) AS u
       FROM r JOIN b6 ON r.business_id = b6.business_id CROSS JOIN m GROUP BY r.user_id),
b7 AS (SELECT r.business_id, sum(r.stars - m.m - u6.u) / (5 + count(*)) AS b
       FROM r JOIN u6 ON r.user_id = u6.user_id CROSS JOIN m GROUP BY r.business_id),
u7 AS (SELECT r.user_id, sum(r.stars - m.m - b7.b) / (5 + count(*)) AS u
       FROM r JOIN b7 ON r.business_id = b7.business_id CROSS JOIN m GROUP BY r.user_id),
b8 AS (SELECT r.business_id, sum(r.stars - m.m - u7.u) / (5 + count(*)) AS b
       FROM r JOIN u7 ON r.user_id = u7.user_id CROSS JOIN m GROUP BY r.business_id),
u8 AS (SELECT r.user_id, sum(r.stars - m.m - b8.b) / (5 + count(*)) AS u
       FROM r JOIN b8 ON r.business_id = b8.business_id CROSS JOIN m GROUP BY r.user_id),
b9 AS (SELECT r.business_id, sum(r.stars - m.m - u8.u) / (5 + count(*)) AS b
       FROM r JOIN u8 ON r.user_id = u8.user_id CROSS JOIN m GROUP BY r.business_id),
u9 AS (SELECT r.user_id, sum(r.stars - m.m - b9.b) / (5 + count(*)) AS u
       FROM r JOIN b9 ON r.business_id = b9.business_id CROSS JOIN m GROUP BY r.user_id),
b10 AS (SELECT r.business_id, sum(r.stars - m.m - u9.u) / (5 + count(*)) AS b
       FROM r JOIN u9 ON r.user_id = u9.user_id CROSS JOIN m GROUP BY r.business_id)
SELECT r.business_id, count(*) AS ratings, avg(r.stars) AS raw_mean, any_value(m.m) + any_value(b10.b) AS adjusted_rating
FROM r JOIN b10 ON r.business_id = b10.business_id CROSS JOIN m
GROUP BY r.business_id
