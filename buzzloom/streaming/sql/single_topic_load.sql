-- uses: file_posts
SELECT 'MossgateData' AS twitter_query, * EXCLUDE (file_id, query_name, landed_at, post, in_reply_to_user_id)
FROM file_posts
WHERE query_name = '#MossgateData' AND id IS NOT NULL AND pk_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY id::BIGINT DESC, landed_at DESC, file_id DESC) = 1
