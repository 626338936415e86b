-- uses: gold_keywords
WITH keywords AS (FROM gold_keywords WHERE entity IS NOT NULL)
SELECT
    entity,
    count(*) FILTER (twitter_query = 'kilnworks') AS kilnworks_posts,
    count(*) FILTER (twitter_query = 'hailstone') AS hailstone_posts,
    ((kilnworks_posts + 0.5) / (SELECT count(DISTINCT pk_id) + 1 FROM keywords WHERE twitter_query = 'kilnworks'))
        / ((hailstone_posts + 0.5) / (SELECT count(DISTINCT pk_id) + 1 FROM keywords WHERE twitter_query = 'hailstone'))
        AS ratio
FROM keywords GROUP BY entity
