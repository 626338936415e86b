-- uses: current_posts
SELECT pk_id, twitter_query, place // 2047 AS batch_no, (place % 2047)::INT AS batch_position, text || ' ->' AS prompt
FROM (
    SELECT *, row_number() OVER (PARTITION BY twitter_query ORDER BY id::BIGINT, pk_id::BIGINT) - 1 AS place
    FROM current_posts WHERE lang = 'en' AND text IS NOT NULL
)
