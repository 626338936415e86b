-- uses: newest_posts
WITH slots AS (
    SELECT unnest(['kilnworks', 'hailstone']) AS twitter_query,
        (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS hour
    FROM range(168)
)
SELECT slots.*, (day_of_week IN (1, 7))::INT AS is_weekend, count(pk_id) AS posts, avg(engagement) AS avg_engagement
FROM slots
LEFT JOIN newest_posts AS post
    ON post.twitter_query = slots.twitter_query
        AND dayofweek(utc_time) + 1 = day_of_week AND hour(utc_time) = slots.hour
GROUP BY ALL
