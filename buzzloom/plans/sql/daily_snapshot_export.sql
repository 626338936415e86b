-- uses: search_matches
SELECT
    query_name,
    (SELECT timezone('UTC', max(indexed_at))::DATE FROM feed_posts) AS snapshot_date,
    id, nullif(post.text, '') AS text, post.created_at, nullif(lang, '') AS lang, public_metrics.*
FROM search_matches JOIN feed_posts AS post USING (id)
