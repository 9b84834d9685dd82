-- Elite status and activity category of every users row.
SELECT user_id, review_count, elite,
       CASE WHEN elite IS NOT NULL AND elite <> '' THEN 'Elite' ELSE 'Regular' END AS elite_status,
       CASE WHEN review_count >= 1000 THEN 'Power User' WHEN review_count >= 500 THEN 'Active User'
            WHEN review_count >= 100 THEN 'Regular User' ELSE 'Occasional User' END AS user_category
FROM users
