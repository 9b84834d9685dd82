-- Names ranked by stored review counter; rows sharing a name merge.
SELECT name, avg(review_count::DOUBLE) AS review_count, max(review_count) AS max_review_count
FROM business WHERE name IS NOT NULL GROUP BY name
ORDER BY max_review_count DESC NULLS LAST, name ASC
