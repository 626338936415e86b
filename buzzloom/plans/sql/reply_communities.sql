-- uses: current_posts
WITH RECURSIVE partners AS MATERIALIZED (
    SELECT author_id::BIGINT AS one, in_reply_to_user_id::BIGINT AS other FROM current_posts WHERE one <> other
    INTERSECT
    SELECT in_reply_to_user_id::BIGINT, author_id::BIGINT FROM current_posts
), reached AS (
    SELECT one AS member, one AS origin FROM partners GROUP BY one HAVING one < min(other)
    UNION
    SELECT other, origin FROM reached JOIN partners ON one = member
), members AS (SELECT member, min(origin) AS community FROM reached GROUP BY member)
SELECT
    member::VARCHAR AS author_id, community::VARCHAR AS community_id,
    count(*) OVER (PARTITION BY community) AS community_size,
    (SELECT count(*) FROM partners WHERE one = member) AS partners
FROM members
