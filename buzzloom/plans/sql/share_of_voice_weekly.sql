-- uses: newest_posts
WITH counts AS (
    SELECT week_start, twitter_query, count(pk_id) AS posts, coalesce(sum(engagement), 0)::BIGINT AS engagement
    FROM (
        SELECT DISTINCT week_start, unnest(['kilnworks', 'hailstone']) AS twitter_query
        FROM newest_posts WHERE week_start IS NOT NULL
    ) LEFT JOIN newest_posts USING (week_start, twitter_query)
    GROUP BY ALL
), shares AS (
    SELECT
        *, posts / sum(posts) OVER (PARTITION BY week_start) AS post_share,
        engagement / nullif(sum(engagement) OVER (PARTITION BY week_start), 0) AS engagement_share
    FROM counts
)
SELECT shares.*, earlier.post_share AS previous_post_share
FROM shares
LEFT JOIN shares AS earlier
    ON earlier.twitter_query = shares.twitter_query AND earlier.week_start = shares.week_start - 7
