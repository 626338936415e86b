-- uses: newest_posts
SELECT
    twitter_query, day, count(*) AS posts, count(DISTINCT author_id) AS authors,
    sum(coalesce(impression_count, 0))::BIGINT AS impressions,
    sum(coalesce(like_count, 0))::BIGINT AS likes,
    sum(coalesce(quote_count, 0))::BIGINT AS quotes,
    sum(coalesce(reply_count, 0))::BIGINT AS replies,
    sum(coalesce(retweet_count, 0))::BIGINT AS reposts
FROM newest_posts GROUP BY ALL
