-- uses: class_engagement_weekly
WITH learned AS (
    SELECT label_set AS twitter_query, label, count(*) / sum(count(*)) OVER (PARTITION BY label_set) AS learned_share
    FROM labelled_posts WHERE text IS NOT NULL AND label IS NOT NULL GROUP BY label_set, label
)
SELECT
    twitter_query, week_start, sum(posts)::BIGINT AS posts,
    sum(abs(coalesce(share, 0) - learned_share)) / 2 AS drift,
    first(label ORDER BY share - learned_share DESC NULLS LAST, label) AS rising_label
FROM (SELECT DISTINCT twitter_query, week_start FROM class_engagement_weekly)
JOIN learned USING (twitter_query)
LEFT JOIN class_engagement_weekly USING (twitter_query, week_start, label)
GROUP BY twitter_query, week_start
