-- Each appearance of a user on a landed page.
SELECT
    entry.id AS author_id, entry.username, entry.name, entry.location, entry.verified,
    entry.created_at AS joined_at, entry.public_metrics.followers_count, landed_at, page_id, place
FROM (SELECT landed_at, page_id, unnest(users) AS entry, generate_subscripts(users, 1) AS place FROM landed_includes)
WHERE entry.id IS NOT NULL
