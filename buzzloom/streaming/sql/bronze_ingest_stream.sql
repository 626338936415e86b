-- uses: file_posts
SELECT
    file_id, query_name, id, author_id, created_at, lang, text,
    CASE WHEN json_type(post, '$.public_metrics') = 'OBJECT'
        THEN struct_pack(impression_count, like_count, quote_count, reply_count, retweet_count) END AS public_metrics,
    from_json(post -> 'edit_history_tweet_ids', '["VARCHAR"]') AS edit_history_tweet_ids,
    from_json(post -> 'referenced_tweets', '[{"type": "VARCHAR", "id": "VARCHAR"}]') AS referenced_tweets
FROM file_posts
