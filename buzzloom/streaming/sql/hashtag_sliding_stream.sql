WITH uses AS (
    SELECT
        query_name, id, translate(entry.tag, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag,
        to_timestamp((floor(epoch(created_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM (SELECT query_name, id, created_at, unnest(entities.hashtags) AS entry FROM raw_posts)
    WHERE created_at IS NOT NULL AND entry.tag IS NOT NULL
)
SELECT
    query_name, window_start, tag, count(DISTINCT id) AS posts,
    (row_number() OVER (PARTITION BY query_name, window_start ORDER BY posts DESC, tag))::INT AS rank
FROM uses GROUP BY query_name, window_start, tag QUALIFY rank <= 10
