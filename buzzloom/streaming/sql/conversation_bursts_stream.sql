WITH paused AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER conversation > 1800000000 AS starts_burst
    FROM raw_posts WHERE conversation_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW conversation AS (PARTITION BY conversation_id ORDER BY created_at)
)
SELECT
    conversation_id, min(created_at) AS burst_start, max(created_at) AS burst_end,
    count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors
FROM (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY conversation_id ORDER BY created_at) AS burst
    FROM paused
)
GROUP BY conversation_id, burst HAVING posts >= 2
