-- uses: post_versions, newest_posts
WITH finds AS (
    SELECT pk_id, twitter_query, count(*) OVER (PARTITION BY pk_id) AS finders FROM post_versions GROUP BY 1, 2
)
SELECT
    finds.twitter_query, day, count(*) AS found, count(*) FILTER (finders = 2) AS shared,
    count(*) FILTER (finds.twitter_query = newest_posts.twitter_query) AS kept, found - kept AS lost
FROM finds JOIN newest_posts USING (pk_id)
GROUP BY 1, 2
