-- The posts of the landed files, flat and typed.
-- uses: parsed_files
SELECT
    file_id, query_name, landed_at, post,
    post ->> 'author_id' AS author_id,
    post ->> 'conversation_id' AS conversation_id,
    try_cast(regexp_extract(post ->> 'created_at', '^\d{4}-\d\d-\d\dT.*') AS TIMESTAMPTZ) AS created_at,
    post ->> 'id' AS id,
    post ->> 'in_reply_to_user_id' AS in_reply_to_user_id,
    post ->> 'lang' AS lang,
    (post ->> 'possibly_sensitive')::BOOLEAN AS possibly_sensitive,
    try_cast(regexp_extract(post -> '$.public_metrics.impression_count', '^-?\d+$') AS BIGINT) AS impression_count,
    try_cast(regexp_extract(post -> '$.public_metrics.like_count', '^-?\d+$') AS BIGINT) AS like_count,
    try_cast(regexp_extract(post -> '$.public_metrics.quote_count', '^-?\d+$') AS BIGINT) AS quote_count,
    try_cast(regexp_extract(post -> '$.public_metrics.reply_count', '^-?\d+$') AS BIGINT) AS reply_count,
    try_cast(regexp_extract(post -> '$.public_metrics.retweet_count', '^-?\d+$') AS BIGINT) AS retweet_count,
    post ->> 'reply_settings' AS reply_settings,
    post ->> 'text' AS text,
    list_min((post ->> '$.edit_history_tweet_ids[*]')::BIGINT[])::VARCHAR AS pk_id
FROM (SELECT * EXCLUDE (elements), unnest(elements) AS post FROM parsed_files)
