-- uses: newest_posts, naive_bayes_score
SELECT
    twitter_query, week_start, label, count(*) AS posts,
    count(*) / sum(count(*)) OVER (PARTITION BY twitter_query, week_start) AS share,
    sum(engagement)::BIGINT AS engagement, avg(engagement) AS avg_engagement
FROM newest_posts JOIN naive_bayes_score USING (pk_id, twitter_query)
WHERE label_set = twitter_query AND label IS NOT NULL AND week_start IS NOT NULL
GROUP BY twitter_query, week_start, label
