-- uses: newest_posts, best_phrases
WITH counts AS (
    SELECT twitter_query, week_start, entity, count(*) AS posts
    FROM newest_posts JOIN best_phrases USING (pk_id) WHERE lang = 'en' AND week_start IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT counts.*, coalesce(earlier, 0) AS previous_posts, (posts + 1) / (previous_posts + 1) AS growth
    FROM counts
    LEFT JOIN (SELECT twitter_query, week_start + 7 AS week_start, entity, posts AS earlier FROM counts)
        USING (twitter_query, week_start, entity)
)
SELECT *,
    (row_number() OVER (PARTITION BY twitter_query, week_start ORDER BY growth DESC, posts DESC, entity))::INT AS rank
FROM compared WHERE posts > previous_posts QUALIFY rank <= 10
