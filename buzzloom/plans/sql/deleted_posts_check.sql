WITH last_seen AS (
    SELECT query_name, id, created_at, snapshot_date AS last_snapshot
    FROM snapshot_posts
    QUALIFY row_number() OVER (PARTITION BY query_name, id ORDER BY snapshot_date DESC) = 1
), expected AS (
    SELECT *, (
        SELECT min(snapshot_date) FROM snapshot_posts later
        WHERE later.query_name = last_seen.query_name AND snapshot_date > last_snapshot
    ) AS missing_from
    FROM last_seen
), replaced AS (
    SELECT older FROM (SELECT id, unnest(edit_history_tweet_ids) AS older FROM raw_posts)
    WHERE older::BIGINT < id::BIGINT
)
SELECT *, CASE WHEN id IN (FROM replaced) THEN 'edited' ELSE 'deleted' END AS reason
FROM expected WHERE missing_from - timezone('UTC', created_at)::DATE < 7
