WITH posts AS (
    SELECT *, class_general_label AS topic
    FROM stored_predictions
    QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY id::BIGINT DESC, row_id DESC) = 1
        AND twitter_query IN ('kilnworks', 'hailstone')
), sides AS (
    SELECT DISTINCT topic, unnest(['kilnworks', 'hailstone']) AS twitter_query FROM posts
), members AS (
    SELECT sides.*, dense_rank() OVER (ORDER BY sides.topic, sides.twitter_query) AS side, pk_id, id, class_openai,
        coalesce(like_count, 0) + coalesce(quote_count, 0) + coalesce(reply_count, 0)
            + coalesce(retweet_count, 0) AS reactions
    FROM sides LEFT JOIN posts ON sides.topic IS NOT DISTINCT FROM posts.topic AND sides.twitter_query = posts.twitter_query
), classes AS (
    SELECT side, first(class_openai ORDER BY holders DESC, class_openai) AS top_class
    FROM (SELECT side, class_openai, count(class_openai) AS holders FROM members GROUP BY ALL) GROUP BY side
), entities AS (
    SELECT side, list(entity ORDER BY holders DESC, entity)[:5] AS keywords
    FROM (
        SELECT side, entity, count(DISTINCT pk_id) AS holders
        FROM members JOIN stored_keywords USING (pk_id, id) WHERE entity IS NOT NULL GROUP BY ALL
    )
    GROUP BY side
)
SELECT
    topic, twitter_query, count(pk_id) AS posts, sum(reactions)::BIGINT AS engagement,
    count(pk_id) / sum(count(pk_id)) OVER (PARTITION BY topic) AS share,
    any_value(top_class) AS top_class, coalesce(any_value(keywords), []) AS keywords
FROM members JOIN classes USING (side) LEFT JOIN entities USING (side)
GROUP BY topic, twitter_query
