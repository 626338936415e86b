-- The newest row of each thread, with the derived values that the reports share.
-- uses: post_versions
SELECT
    *,
    timezone('UTC', created_at) AS utc_time,
    utc_time::DATE AS day,
    date_trunc('week', utc_time)::DATE AS week_start,
    coalesce(like_count, 0) + coalesce(quote_count, 0) + coalesce(reply_count, 0)
        + coalesce(retweet_count, 0) AS engagement
FROM post_versions
WHERE pk_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY id::BIGINT DESC, landed_at DESC, twitter_query) = 1
