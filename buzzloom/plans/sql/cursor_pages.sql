-- uses: search_matches
WITH paged AS (
    SELECT
        search.query_name, id::BIGINT AS id,
        (row_number() OVER (PARTITION BY search.query_name ORDER BY id::BIGINT DESC) + 99) // 100 AS page_no
    FROM search_queries AS search
    LEFT JOIN search_matches AS post
        ON post.query_name = search.query_name AND id::BIGINT > coalesce(since_id::BIGINT, -1)
)
SELECT
    query_name, page_no::INT AS page_no, count(id)::INT AS result_count,
    max(id)::VARCHAR AS newest_id, min(id)::VARCHAR AS oldest_id,
    page_no < max(page_no) OVER (PARTITION BY query_name) AS has_next
FROM paged GROUP BY query_name, paged.page_no
