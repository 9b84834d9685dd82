-- Total compliments and first compliment kind of every users row.
SELECT user_id,
       compliment_hot + compliment_more + compliment_profile + compliment_cute + compliment_list
       + compliment_note + compliment_plain + compliment_cool + compliment_funny
       + compliment_writer + compliment_photos AS total_compliments,
       CASE WHEN compliment_hot > 0 THEN 'Hot' WHEN compliment_cool > 0 THEN 'Cool'
            WHEN compliment_funny > 0 THEN 'Funny' WHEN compliment_writer > 0 THEN 'Writer'
            WHEN compliment_photos > 0 THEN 'Photos' ELSE 'Other' END AS primary_compliment_type
FROM users
