-- uses: poll_and_land
SELECT
    query_name, started_at AS landed_at, id, author_id, conversation_id, created_at, in_reply_to_user_id, lang,
    possibly_sensitive, public_metrics, reply_settings, text, edit_history_tweet_ids, referenced_tweets, geo, entities
FROM (SELECT run_id, id FROM poll_and_land) JOIN poll_runs USING (run_id) JOIN feed_posts USING (id)
