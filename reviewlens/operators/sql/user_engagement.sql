-- The most prolific users by stored review counter, with segment labels.
SELECT user_id, name, review_count, average_stars AS avg_rating,
       useful AS useful_votes, funny AS funny_votes, cool AS cool_votes, fans,
       CASE WHEN elite IS NOT NULL AND elite <> '' THEN 'Elite' ELSE 'Regular' END AS elite_status,
       CASE WHEN review_count >= 1000 THEN 'Power User' WHEN review_count >= 500 THEN 'Active User'
            WHEN review_count >= 100 THEN 'Regular User' ELSE 'Occasional User' END AS user_category
FROM users WHERE review_count > 50
ORDER BY review_count DESC, avg_rating DESC NULLS FIRST, user_id ASC NULLS LAST, name ASC NULLS LAST
LIMIT 50
