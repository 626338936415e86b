-- uses: post_versions
WITH kept AS (
    SELECT * FROM post_versions WHERE epoch_us(landed_at) - epoch_us(created_at) <= 86400000000
    QUALIFY row_number() OVER (PARTITION BY twitter_query, id ORDER BY landed_at) = 1
)
SELECT
    twitter_query, timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS window_start, count(*) AS posts,
    sum(coalesce(impression_count, 0))::BIGINT AS impressions, sum(coalesce(like_count, 0))::BIGINT AS likes
FROM kept GROUP BY ALL
