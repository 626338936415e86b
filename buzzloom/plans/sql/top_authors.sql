-- uses: newest_posts, author_profiles
WITH authors AS (
    SELECT
        twitter_query, author_id, count(*) AS posts, count(DISTINCT text) AS distinct_texts,
        sum(engagement)::BIGINT AS engagement
    FROM newest_posts WHERE author_id IS NOT NULL GROUP BY ALL
)
SELECT
    twitter_query, author_id, (row_number() OVER ranking)::INT AS rank, username, posts, distinct_texts, engagement,
    sum(posts) OVER ranking / sum(posts) OVER (PARTITION BY twitter_query) AS cumulative_share
FROM authors LEFT JOIN author_profiles USING (author_id)
WINDOW ranking AS (PARTITION BY twitter_query ORDER BY posts DESC, author_id::BIGINT)
QUALIFY rank <= 20
