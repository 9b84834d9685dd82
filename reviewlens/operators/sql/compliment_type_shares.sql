-- Count and share of the most complimented users per first compliment kind.
SELECT compliment_type, count(*) AS count, count(*)::DOUBLE / (SELECT count(*) FROM user_compliments) AS share
FROM user_compliments GROUP BY compliment_type
