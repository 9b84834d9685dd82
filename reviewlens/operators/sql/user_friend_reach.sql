-- Friends of every user over all rows of the user, and those who wrote a review.
WITH members AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
     named AS (SELECT DISTINCT user_id, friend
               FROM (SELECT user_id, unnest(friends) AS friend FROM users WHERE user_id IS NOT NULL)
               WHERE friend <> user_id)
SELECT m.user_id, count(n.friend) AS friends,
       count(CASE WHEN n.friend IN (SELECT user_id FROM review WHERE user_id IS NOT NULL) THEN 1 END) AS reviewers_reached
FROM members m LEFT JOIN named n ON n.user_id = m.user_id
GROUP BY m.user_id
