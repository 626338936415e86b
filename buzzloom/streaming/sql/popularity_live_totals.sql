-- uses: newest_posts
SELECT
    twitter_query, lang, count(*) AS posts,
    sum(coalesce(impression_count, 0))::BIGINT AS impressions, sum(engagement)::BIGINT AS engagement
FROM newest_posts GROUP BY ALL
