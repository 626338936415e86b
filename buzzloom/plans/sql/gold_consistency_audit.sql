-- uses: current_posts
WITH due AS (
    SELECT 'predictions' AS table_name, pk_id, twitter_query,
        to_json([id::BIGINT, impression_count, like_count, quote_count, reply_count, retweet_count]) AS compared
    FROM current_posts WHERE lang = 'en'
    UNION ALL
    SELECT 'keywords', pk_id, twitter_query, to_json(id) FROM current_posts WHERE lang = 'en' AND text IS NOT NULL
), written AS (
    SELECT 'predictions' AS table_name, row_id, pk_id, twitter_query,
        to_json([id::BIGINT, impression_count, like_count, quote_count, reply_count, retweet_count]) AS compared
    FROM stored_predictions
    UNION ALL
    SELECT 'keywords', row_id, pk_id, twitter_query, to_json(id) FROM stored_keywords
)
SELECT
    table_name,
    coalesce(due.twitter_query, written.twitter_query) AS twitter_query,
    CASE
        WHEN row_id IS NULL THEN 'missing'
        WHEN due.compared IS NULL THEN 'orphaned'
        WHEN due.compared = written.compared AND due.twitter_query = written.twitter_query THEN 'current'
        ELSE 'stale'
    END AS status,
    count(DISTINCT pk_id) AS posts,
    count(row_id) AS stored_rows
FROM due FULL JOIN written USING (table_name, pk_id)
GROUP BY ALL
