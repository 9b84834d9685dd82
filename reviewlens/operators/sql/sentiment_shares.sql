-- Count and share of active users per star sentiment.
SELECT sentiment, count(*) AS count, count(*)::DOUBLE / (SELECT count(*) FROM user_sentiment) AS share
FROM user_sentiment GROUP BY sentiment
