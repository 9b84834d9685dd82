-- Names with the most compliments among the most complimented users.
SELECT user_name, sum(compliment_count)::BIGINT AS compliment_count FROM user_compliments
WHERE user_name IS NOT NULL GROUP BY user_name ORDER BY compliment_count DESC, user_name ASC LIMIT 10
