-- uses: search_matches
SELECT
    CASE query_name WHEN 'kilnworks' THEN 'kilnworks' WHEN 'hailstonedb' THEN 'hailstone' END AS twitter_query,
    author_id, conversation_id, created_at, id, in_reply_to_user_id, lang, possibly_sensitive,
    public_metrics.impression_count, public_metrics.like_count, public_metrics.quote_count,
    public_metrics.reply_count, public_metrics.retweet_count, reply_settings, text,
    list_min(edit_history_tweet_ids::BIGINT[])::VARCHAR AS pk_id
FROM feed_posts
JOIN (SELECT query_name, id FROM search_matches) USING (id)
JOIN search_queries USING (query_name)
WHERE twitter_query IS NOT NULL AND pk_id IS NOT NULL AND (since_id IS NULL OR id::BIGINT > since_id::BIGINT)
QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY id::BIGINT DESC, twitter_query) = 1
