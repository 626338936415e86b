-- uses: newest_posts
SELECT
    pk_id, post.id, twitter_query,
    coalesce(public_metrics.impression_count, post.impression_count) AS impression_count,
    coalesce(public_metrics.like_count, post.like_count) AS like_count,
    coalesce(public_metrics.quote_count, post.quote_count) AS quote_count,
    coalesce(public_metrics.reply_count, post.reply_count) AS reply_count,
    coalesce(public_metrics.retweet_count, post.retweet_count) AS retweet_count,
    snapshot_date AS refreshed_on
FROM newest_posts AS post
LEFT JOIN snapshot_posts AS seen
    ON seen.id = post.id AND public_metrics IS NOT NULL AND snapshot_date > timezone('UTC', landed_at)::DATE
QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY snapshot_date DESC, query_name) = 1
