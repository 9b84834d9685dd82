-- Correlation of every pair of user metrics over the rows that hold both.
WITH numbered AS (SELECT row_number() OVER () AS place, review_count::DOUBLE AS review_count, average_stars, useful::DOUBLE AS useful,
                         funny::DOUBLE AS funny, cool::DOUBLE AS cool, fans::DOUBLE AS fans FROM users),
     cells AS (UNPIVOT numbered ON review_count, average_stars, useful, funny, cool, fans INTO NAME metric VALUE amount)
SELECT a.metric, b.metric AS other_metric, count(*) AS users,
       CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount) THEN corr(a.amount, b.amount) END AS correlation
FROM cells a JOIN cells b USING (place)
GROUP BY a.metric, b.metric
