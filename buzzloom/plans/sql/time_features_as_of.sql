-- uses: current_posts, time_features_history_stream
SELECT reply.pk_id, conversation_id, reply.created_at, valid_from AS feature_time, day_of_week, is_weekend
FROM current_posts AS reply
LEFT JOIN time_features_history_stream AS opener
    ON opener.pk_id = reply.conversation_id
    AND valid_from <= reply.created_at
    AND reply.created_at < coalesce(valid_to, 'infinity')
WHERE in_reply_to_user_id IS NOT NULL
