-- uses: newest_posts
SELECT
    pk_id, created_at,
    (dayofweek(utc_time) + 1)::INT AS day_of_week,
    CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend
FROM newest_posts
