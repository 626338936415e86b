-- uses: gold_keywords
WITH keywords AS (
    SELECT
        twitter_query, pk_id, entity,
        count(*) OVER (PARTITION BY twitter_query, entity) AS alone,
        count(DISTINCT pk_id) OVER (PARTITION BY twitter_query) AS all_posts
    FROM gold_keywords WHERE entity IS NOT NULL
)
SELECT
    a.twitter_query, a.entity AS entity_a, b.entity AS entity_b, count(*) AS posts,
    a.alone AS posts_a, b.alone AS posts_b,
    count(*) * a.all_posts / (a.alone * b.alone) AS lift
FROM keywords AS a JOIN keywords AS b ON a.pk_id = b.pk_id AND a.entity < b.entity
WHERE NOT list_has_any(string_split(a.entity, ' '), string_split(b.entity, ' '))
GROUP BY a.twitter_query, a.entity, b.entity, a.alone, b.alone, a.all_posts HAVING count(*) >= 2
