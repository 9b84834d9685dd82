-- Mean review volume and rating given per sentiment group.
SELECT sentiment, avg(total_reviews::DOUBLE) AS total_reviews, avg(avg_rating_given) AS avg_rating_given
FROM user_sentiment GROUP BY sentiment
