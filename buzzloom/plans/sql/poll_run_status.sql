-- The runs are carried out one after the other, each from the mark that the one before left.
-- uses: search_matches
WITH RECURSIVE turns AS (
    SELECT *, row_number() OVER (PARTITION BY query_name ORDER BY started_at, run_id) AS turn FROM poll_runs
), done AS (
    SELECT query_name, 0::BIGINT AS turn, 0::BIGINT AS fetched, NULL::BIGINT AS mark_before, since_id::BIGINT AS mark
    FROM search_queries
    UNION ALL
    SELECT done.query_name, turns.turn, count(id), mark, coalesce(max(id::BIGINT), mark)
    FROM done
    JOIN turns ON turns.query_name = done.query_name AND turns.turn = done.turn + 1
    LEFT JOIN (SELECT query_name, id, indexed_at FROM search_matches JOIN feed_posts USING (id)) AS post
        ON post.query_name = done.query_name AND indexed_at <= started_at AND id::BIGINT > coalesce(mark, -1)
    GROUP BY done.query_name, turns.turn, mark
)
SELECT
    run_id, query_name, fetched, (fetched + 99) // 100 AS pages,
    mark_before::VARCHAR AS mark_before, mark::VARCHAR AS mark_after,
    if(fetched > 0, 'Updated at ', 'No update at ') || strftime(timezone('UTC', started_at), '%Y%m%d_%H%M%S') AS status
FROM done JOIN turns USING (query_name, turn)
