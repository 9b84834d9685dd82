-- Count and share of the most active users per activity category.
SELECT user_category, count(*) AS count, count(*)::DOUBLE / (SELECT count(*) FROM user_engagement) AS share
FROM user_engagement GROUP BY user_category
