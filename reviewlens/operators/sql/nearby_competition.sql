-- Rivals of the same category within 5 km, by comparing all places.
WITH places AS (
  SELECT DISTINCT business_id, trim(split_part(categories, ',', 1), ' ') AS category, radians(latitude) AS lat, radians(longitude) AS lon
  FROM business WHERE is_open = 1 AND business_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND trim(split_part(categories, ',', 1), ' ') <> ''),
rated AS (SELECT business_id, (SELECT avg(stars) FROM review r WHERE r.business_id = p.business_id) AS m
          FROM (SELECT DISTINCT business_id FROM places) p),
rivals AS (
  SELECT DISTINCT a.business_id, b.business_id AS rival
  FROM places a JOIN places b ON a.category = b.category AND a.business_id <> b.business_id
    AND 2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= 5)
SELECT o.business_id, o.m AS mean_stars, count(v.rival) AS rivals, count(*) FILTER (t.m > o.m) AS better_rivals, avg(t.m) AS rivals_mean_stars
FROM rated o LEFT JOIN rivals v ON v.business_id = o.business_id LEFT JOIN rated t ON t.business_id = v.rival
GROUP BY o.business_id, o.m
