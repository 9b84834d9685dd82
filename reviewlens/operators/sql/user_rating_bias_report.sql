-- Stored average stars of each users row against the stars given in reviews.
SELECT u.user_id, u.average_stars AS stored_average, count(*) AS observed_reviews,
       avg(r.stars) AS observed_mean, avg(r.stars) - u.average_stars AS gap
FROM (SELECT *, row_number() OVER () AS row_key FROM users) u
JOIN review r ON r.user_id = u.user_id AND r.stars IS NOT NULL
GROUP BY u.row_key, u.user_id, u.average_stars
