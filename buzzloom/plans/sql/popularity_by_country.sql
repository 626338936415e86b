-- uses: posts_with_author_and_place
SELECT
    twitter_query, country_code, count(*) AS posts,
    count(DISTINCT author_id) AS authors, count(DISTINCT place_id) AS places,
    count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share
FROM posts_with_author_and_place GROUP BY twitter_query, country_code
