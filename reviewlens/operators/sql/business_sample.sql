-- The first five business rows in a fixed order.
SELECT name, city, stars, review_count FROM business
ORDER BY business_id ASC NULLS LAST, name ASC NULLS LAST, city ASC NULLS LAST,
         stars ASC NULLS LAST, review_count ASC NULLS LAST
LIMIT 5
