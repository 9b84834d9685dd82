-- Equal-width histogram (20 bins) of the engagement mart's stored review counts.
WITH v AS (SELECT review_count::DOUBLE AS x FROM user_engagement WHERE review_count IS NOT NULL),
     b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
     k AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                       ELSE least(floor((v.x - b.lo) / ((b.hi - b.lo) / 20.0)) + 1, 20) END::INTEGER AS bin,
                  b.lo, b.hi
           FROM v, b)
SELECT bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 20.0) END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 20.0) END AS upper,
       count(*) AS count
FROM k GROUP BY bin, lo, hi ORDER BY bin
