-- uses: current_posts, post_tokens
WITH phrases AS (
    SELECT pk_id, twitter_query, token AS entity FROM post_tokens WHERE lang = 'en'
    UNION ALL
    SELECT pk_id, twitter_query, token || ' ' || lead(token) OVER (PARTITION BY pk_id ORDER BY place)
    FROM post_tokens WHERE lang = 'en'
), scored AS (
    SELECT pk_id, twitter_query, entity, round(
        count(*) * ln((SELECT count(text) FROM current_posts WHERE lang = 'en') / count(*) OVER (PARTITION BY entity)),
        6
    ) AS score
    FROM phrases WHERE entity IS NOT NULL GROUP BY pk_id, twitter_query, entity
)
SELECT *, (row_number() OVER (PARTITION BY pk_id ORDER BY score DESC, entity))::INT AS rank
FROM scored QUALIFY rank <= 5
