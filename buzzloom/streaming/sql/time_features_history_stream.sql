SELECT
    pk_id, created_at,
    (dayofweek(timezone('UTC', created_at)) + 1)::INT AS day_of_week,
    (day_of_week IN (1, 7))::INT AS is_weekend,
    created_at AS valid_from,
    lead(created_at) OVER (PARTITION BY pk_id ORDER BY created_at) AS valid_to
FROM (SELECT DISTINCT list_min(edit_history_tweet_ids::BIGINT[])::VARCHAR AS pk_id, created_at FROM raw_posts)
WHERE pk_id IS NOT NULL AND created_at IS NOT NULL
