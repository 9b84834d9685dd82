-- Counts of review-table problems, one row per check.
WITH d AS (SELECT DISTINCT * FROM review),
     c AS (
  SELECT
    (SELECT count(*) FROM review WHERE review_id IS NULL) AS null_review_id,
    (SELECT count(*) FROM review WHERE stars IS NULL) AS null_stars,
    (SELECT count(*) FROM review WHERE stars IS NOT NULL AND stars NOT IN (1, 2, 3, 4, 5)) AS stars_out_of_range,
    (SELECT count(*) FROM review WHERE date IS NULL) AS null_date,
    (SELECT count(*) FROM review r WHERE r.business_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = r.business_id)) AS orphan_business,
    (SELECT count(*) FROM review r WHERE r.user_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)) AS orphan_user,
    (SELECT count(*) FROM review WHERE business_id IS NULL) AS null_business_id,
    (SELECT count(*) FROM review WHERE user_id IS NULL) AS null_user_id,
    (SELECT count(*) FROM review) - (SELECT count(*) FROM d) AS exact_copy,
    (SELECT count(*) FROM d WHERE review_id IS NOT NULL)
      - (SELECT count(DISTINCT review_id) FROM review) AS conflicting_id)
SELECT * FROM (
  SELECT 'null_review_id' AS "check", null_review_id::BIGINT AS rows FROM c
  UNION ALL SELECT 'null_stars', null_stars FROM c
  UNION ALL SELECT 'stars_out_of_range', stars_out_of_range FROM c
  UNION ALL SELECT 'null_date', null_date FROM c
  UNION ALL SELECT 'orphan_business', orphan_business FROM c
  UNION ALL SELECT 'orphan_user', orphan_user FROM c
  UNION ALL SELECT 'null_business_id', null_business_id FROM c
  UNION ALL SELECT 'null_user_id', null_user_id FROM c
  UNION ALL SELECT 'exact_copy', exact_copy FROM c
  UNION ALL SELECT 'conflicting_id', conflicting_id FROM c)
