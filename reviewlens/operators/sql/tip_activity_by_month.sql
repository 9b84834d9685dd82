-- Monthly tips and their compliments per city, with the tips so far.
WITH places AS (SELECT DISTINCT business_id, city FROM business),
     monthly AS (SELECT city, date_trunc('month', date)::DATE AS month, count(*) AS tips, coalesce(sum(compliment_count), 0)::BIGINT AS tip_compliments
                 FROM tip JOIN places USING (business_id) WHERE date IS NOT NULL GROUP BY ALL)
SELECT a.city, a.month, a.tips, a.tip_compliments,
       (SELECT sum(b.tips) FROM monthly b WHERE b.city IS NOT DISTINCT FROM a.city AND b.month <= a.month)::BIGINT AS cumulative_tips
FROM monthly a
