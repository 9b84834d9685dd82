-- Cities with the most business rows.
SELECT city, count(*) AS count FROM business GROUP BY city
ORDER BY count DESC, city ASC NULLS LAST LIMIT 20
