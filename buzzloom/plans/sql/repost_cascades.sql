WITH RECURSIVE posts AS (
    SELECT
        id, author_id, public_metrics.impression_count,
        [link FOR link IN referenced_tweets IF link.type IN ('retweeted', 'quoted')][1] AS link
    FROM feed_posts
), linked AS MATERIALIZED (
    SELECT posts.*, parent.id AS parent_id
    FROM posts LEFT JOIN feed_posts AS parent ON parent.id = link.id AND parent.id::BIGINT < posts.id::BIGINT
), trees AS (
    SELECT id, id AS root_id, 0 AS depth FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT linked.id, root_id, depth + 1 FROM linked JOIN trees ON linked.parent_id = trees.id
)
SELECT
    root_id, count(*) FILTER (link.type = 'retweeted') AS reposts, count(*) FILTER (link.type = 'quoted') AS quotes,
    max(depth) AS max_depth, count(DISTINCT author_id) AS authors,
    sum(coalesce(impression_count, 0))::BIGINT AS impressions
FROM trees JOIN linked USING (id) WHERE depth > 0 GROUP BY root_id
