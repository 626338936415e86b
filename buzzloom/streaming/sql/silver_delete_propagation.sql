-- uses: current_posts, gold_keywords
WITH deleted AS (
    SELECT list_min(edit_history_tweet_ids::BIGINT[])::VARCHAR AS pk_id
    FROM (SELECT *, unnest(list_append(edit_history_tweet_ids, id)) AS named FROM raw_posts)
    WHERE query_name IN ('kilnworks', 'hailstonedb') AND named IN (SELECT id FROM deletion_notices)
), posts AS (
    FROM current_posts ANTI JOIN deleted USING (pk_id)
), listed (table_name, twitter_query, item) AS (
    SELECT 'current_posts', twitter_query, pk_id FROM posts
    UNION ALL
    SELECT 'gold_predictions', twitter_query, pk_id FROM posts WHERE lang = 'en'
    UNION ALL
    SELECT 'gold_keywords', twitter_query, pk_id FROM gold_keywords SEMI JOIN posts USING (pk_id)
    UNION ALL
    SELECT 'time_features_stream', NULL, pk_id FROM posts
    UNION ALL
    SELECT 'popularity_live_totals', twitter_query, lang FROM posts
    UNION ALL
    SELECT 'keyword_counts_stream', posts.twitter_query, entity
    FROM gold_keywords JOIN posts USING (pk_id) WHERE entity IS NOT NULL AND created_at IS NOT NULL
)
SELECT *, count(*) AS amount FROM listed GROUP BY ALL
