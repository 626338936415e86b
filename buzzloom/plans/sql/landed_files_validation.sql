-- uses: parsed_files, file_posts
SELECT
    file_id, file.query_name,
    CASE WHEN elements IS NULL THEN 'corrupt' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS status,
    count(post) AS posts,
    count(post) FILTER (id IS NULL) AS missing_id,
    count(id) FILTER (pk_id IS NULL) AS missing_key,
    count(id) FILTER (pk_id IS NOT NULL) AS accepted,
    count(id) FILTER (pk_id IS NOT NULL AND (
        ((post ->> 'created_at') IS NOT NULL AND created_at IS NULL)
        OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(post, '$.public_metrics.*'))
    )) AS bad_values
FROM parsed_files AS file LEFT JOIN file_posts USING (file_id)
GROUP BY ALL
