-- uses: newest_posts
SELECT
    twitter_query, user_id, count(DISTINCT author_id) AS authors, count(DISTINCT pk_id) AS posts,
    (row_number() OVER (PARTITION BY twitter_query ORDER BY authors DESC, posts DESC, user_id::BIGINT))::INT AS rank
FROM (SELECT *, unnest([mention.id FOR mention IN entities.mentions]) AS user_id FROM newest_posts)
WHERE user_id <> author_id
GROUP BY twitter_query, user_id
QUALIFY rank <= 20
