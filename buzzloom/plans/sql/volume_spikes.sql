-- uses: newest_posts
WITH days AS (
    SELECT twitter_query, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM newest_posts GROUP BY twitter_query
), counts AS (
    SELECT twitter_query, day, count(pk_id) AS posts
    FROM days LEFT JOIN newest_posts USING (twitter_query, day) GROUP BY ALL
)
SELECT
    *,
    CASE WHEN count(*) OVER earlier = 7 THEN avg(posts) OVER earlier END AS baseline,
    CASE WHEN count(*) OVER earlier = 7 THEN stddev_samp(posts) OVER earlier END AS deviation,
    coalesce(posts > baseline + 3 * deviation + 1e-9, false) AS is_spike
FROM counts
WINDOW earlier AS (PARTITION BY twitter_query ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
