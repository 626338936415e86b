-- uses: naive_bayes_score, best_phrases
WITH classed AS (
    SELECT pk_id, twitter_query, label, count(*) OVER (PARTITION BY twitter_query, label) AS class_posts
    FROM naive_bayes_score WHERE label_set = twitter_query AND label IS NOT NULL
)
SELECT
    twitter_query, label, entity, count(*) AS posts, class_posts, count(*) / class_posts AS share,
    (row_number() OVER (PARTITION BY twitter_query, label ORDER BY count(*) DESC, entity))::INT AS rank
FROM classed JOIN best_phrases USING (pk_id)
GROUP BY twitter_query, label, entity, class_posts QUALIFY rank <= 10
