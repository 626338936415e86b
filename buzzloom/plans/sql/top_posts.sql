-- uses: newest_posts
SELECT
    pk_id, twitter_query, week_start,
    (row_number() OVER (PARTITION BY twitter_query, week_start ORDER BY engagement DESC, pk_id::BIGINT))::INT AS rank,
    author_id, text, engagement
FROM newest_posts WHERE week_start IS NOT NULL QUALIFY rank <= 10
