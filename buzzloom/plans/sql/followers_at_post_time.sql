-- uses: current_posts, user_sightings
SELECT
    pk_id, twitter_query, post.author_id, landed_at AS seen_at, followers_count,
    impression_count / nullif(followers_count, 0) AS impressions_per_follower
FROM current_posts AS post
LEFT JOIN (FROM user_sightings WHERE followers_count IS NOT NULL) AS seen
    ON seen.author_id = post.author_id AND landed_at <= created_at
QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY landed_at DESC, page_id DESC, place DESC) = 1
