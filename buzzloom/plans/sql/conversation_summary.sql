-- uses: newest_posts
SELECT
    conversation_id, count(*) AS posts, count(*) FILTER (twitter_query = 'kilnworks') AS kilnworks_posts,
    count(DISTINCT author_id) AS participants, min(created_at) AS first_at, max(created_at) AS last_at,
    sum(engagement)::BIGINT AS engagement, max(author_id) FILTER (pk_id = conversation_id) AS opener_id
FROM newest_posts WHERE conversation_id IS NOT NULL GROUP BY conversation_id
