-- Mean activity, rating and votes per activity category.
SELECT user_category, avg(review_count::DOUBLE) AS review_count, avg(avg_rating) AS avg_rating,
       avg(useful_votes::DOUBLE) AS useful_votes, avg(funny_votes::DOUBLE) AS funny_votes,
       avg(cool_votes::DOUBLE) AS cool_votes
FROM user_engagement GROUP BY user_category
