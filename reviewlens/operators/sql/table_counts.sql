-- Row counts of the three input tables.
SELECT (SELECT count(*) FROM business) AS total_businesses,
       (SELECT count(*) FROM review) AS total_reviews,
       (SELECT count(*) FROM users) AS total_users
