-- uses: file_posts
SELECT
    CASE query_name WHEN 'kilnworks' THEN 'kilnworks' ELSE 'hailstone' END AS twitter_query,
    * EXCLUDE (file_id, query_name, landed_at, post)
FROM file_posts
WHERE query_name IN ('kilnworks', 'hailstonedb') AND id IS NOT NULL AND pk_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY id::BIGINT DESC, landed_at DESC, file_id DESC) = 1
