-- The five most active users of the engagement mart.
SELECT name, review_count, user_category FROM user_engagement
ORDER BY review_count DESC, avg_rating DESC NULLS FIRST, user_id ASC NULLS LAST, name ASC NULLS LAST LIMIT 5
