WITH sightings AS (
    SELECT query_name, landed_at, page_id, unnest(users) AS entry, generate_subscripts(users, 1) AS place
    FROM landed_includes
)
SELECT post.query_name, id, post.landed_at, author_id, page_id, entry.username, entry.public_metrics.followers_count
FROM raw_posts AS post
LEFT JOIN sightings AS seen
    ON seen.query_name = post.query_name AND entry.id = author_id
    AND seen.landed_at BETWEEN post.landed_at AND post.landed_at + INTERVAL 2 SECOND
QUALIFY row_number() OVER (PARTITION BY post.query_name, id, post.landed_at ORDER BY seen.landed_at, page_id, place) = 1
