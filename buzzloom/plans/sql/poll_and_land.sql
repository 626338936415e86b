-- uses: search_matches, poll_run_status
SELECT
    found.query_name, post.id, run_id,
    ((row_number() OVER (PARTITION BY run_id ORDER BY post.id::BIGINT DESC) + 99) // 100)::INT AS page_no,
    post.text, username, full_name AS place_name
FROM search_matches AS found
JOIN feed_posts AS post ON post.id = found.id
JOIN poll_run_status AS run
    ON run.query_name = found.query_name AND post.id::BIGINT > coalesce(mark_before::BIGINT, -1)
JOIN poll_runs USING (run_id)
LEFT JOIN feed_users ON feed_users.id = post.author_id
LEFT JOIN feed_places ON feed_places.id = post.geo.place_id
WHERE indexed_at <= started_at
