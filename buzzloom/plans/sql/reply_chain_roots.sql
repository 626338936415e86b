WITH RECURSIVE posts AS (
    SELECT id, [link.id FOR link IN referenced_tweets IF link.type = 'replied_to'][1] AS target FROM raw_posts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, query_name) = 1
), linked AS MATERIALIZED (
    SELECT posts.*, parent.id AS parent_id
    FROM posts LEFT JOIN posts AS parent ON parent.id = posts.target AND parent.id::BIGINT < posts.id::BIGINT
), chains AS (
    SELECT id, parent_id, id AS root_id, 0 AS depth, target IS NOT NULL AS is_broken FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT linked.id, linked.parent_id, root_id, depth + 1, is_broken
    FROM linked JOIN chains ON linked.parent_id = chains.id
)
SELECT * FROM chains
