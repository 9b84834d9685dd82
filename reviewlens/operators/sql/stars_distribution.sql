-- Row count per listed star value.
SELECT stars, count(*) AS count FROM business WHERE stars IS NOT NULL GROUP BY stars ORDER BY stars
