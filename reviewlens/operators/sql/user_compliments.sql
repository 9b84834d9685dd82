-- Users ranked by compliments received, naming the first kind they got.
WITH t AS (
  SELECT *, compliment_hot + compliment_more + compliment_profile + compliment_cute + compliment_list
            + compliment_note + compliment_plain + compliment_cool + compliment_funny
            + compliment_writer + compliment_photos AS total_compliments,
         CASE WHEN compliment_hot > 0 THEN 'Hot' WHEN compliment_cool > 0 THEN 'Cool'
              WHEN compliment_funny > 0 THEN 'Funny' WHEN compliment_writer > 0 THEN 'Writer'
              WHEN compliment_photos > 0 THEN 'Photos' ELSE 'Other' END AS primary_compliment_type
  FROM users)
SELECT user_id, name AS user_name, review_count, average_stars,
       compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
       compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
       compliment_photos, total_compliments, primary_compliment_type,
       primary_compliment_type AS compliment_type, total_compliments AS compliment_count
FROM t WHERE total_compliments > 0
ORDER BY total_compliments DESC, review_count DESC NULLS FIRST, user_id ASC NULLS LAST, user_name ASC NULLS LAST
LIMIT 30
