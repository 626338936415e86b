WITH landings AS (
    SELECT
        query_name, landed_at, max(id::BIGINT) AS newest,
        max(max(id::BIGINT)) OVER (
            PARTITION BY query_name ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mark
    FROM raw_posts GROUP BY query_name, landed_at
)
SELECT
    query_name, landed_at, count(*) AS row_count, newest::VARCHAR AS newest_id,
    mark::VARCHAR AS mark_before, greatest(mark, newest)::VARCHAR AS mark_after,
    count(DISTINCT id) FILTER (mark IS NULL OR id::BIGINT > mark) AS new_posts,
    count(DISTINCT id) FILTER (id::BIGINT <= mark) AS old_posts
FROM raw_posts JOIN landings USING (query_name, landed_at)
GROUP BY query_name, landed_at, newest, mark
