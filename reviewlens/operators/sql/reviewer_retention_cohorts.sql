-- Reviewers of each starting year who wrote in each year since, zeros included.
WITH wrote AS (SELECT DISTINCT user_id, year(date)::INT AS y FROM review WHERE user_id IS NOT NULL AND date IS NOT NULL),
     began AS (SELECT user_id, min(y) AS c FROM wrote GROUP BY user_id),
     grid AS (SELECT c, count(*) AS n, unnest(range(0, (SELECT max(y) FROM wrote) - c + 1))::INT AS since FROM began GROUP BY c)
SELECT g.c AS cohort_year, g.since AS years_since, g.n AS cohort_users,
       (SELECT count(*) FROM began b JOIN wrote w ON w.user_id = b.user_id WHERE b.c = g.c AND w.y = g.c + g.since) AS active_users,
       (SELECT count(*) FROM began b JOIN wrote w ON w.user_id = b.user_id WHERE b.c = g.c AND w.y = g.c + g.since) / g.n AS retention
FROM grid g
