-- Every landed row about the two technologies, flat and with its thread key.
SELECT
    CASE query_name WHEN 'kilnworks' THEN 'kilnworks' ELSE 'hailstone' END AS twitter_query,
    author_id, conversation_id, created_at, id, in_reply_to_user_id, lang, possibly_sensitive,
    public_metrics.impression_count, public_metrics.like_count, public_metrics.quote_count,
    public_metrics.reply_count, public_metrics.retweet_count,
    reply_settings, text,
    list_min(edit_history_tweet_ids::BIGINT[])::VARCHAR AS pk_id,
    landed_at, geo.place_id, entities
FROM raw_posts
WHERE query_name IN ('kilnworks', 'hailstonedb')
