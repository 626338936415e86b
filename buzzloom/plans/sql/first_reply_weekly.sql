-- uses: newest_posts, post_versions
WITH posts AS (
    SELECT
        pk_id, twitter_query, conversation_id, author_id, floor(epoch(written_at)) AS second,
        date_trunc('week', timezone('UTC', written_at))::DATE AS week_start
    FROM newest_posts JOIN (SELECT pk_id, min(created_at) AS written_at FROM post_versions GROUP BY ALL) USING (pk_id)
    WHERE author_id IS NOT NULL AND written_at IS NOT NULL
), openers AS (
    SELECT twitter_query, week_start, (
        SELECT min(reply.second - opener.second) FROM posts reply
        WHERE reply.conversation_id = opener.pk_id AND reply.author_id <> opener.author_id
    ) AS wait
    FROM posts opener WHERE pk_id = conversation_id
)
SELECT
    twitter_query, week_start, count(*) AS opened, count(wait) AS answered,
    count(*) FILTER (wait BETWEEN 0 AND 3600) AS answered_in_hour, avg(wait) FILTER (wait >= 0) AS avg_wait_seconds
FROM openers GROUP BY ALL
