-- uses: current_posts
SELECT
    ['technology_language', 'technology', 'language', 'total'][grouping(twitter_query, lang) + 1] AS level,
    twitter_query, lang, count(*) AS posts, count(DISTINCT author_id) AS authors,
    count(text) FILTER (lang = 'en') AS scorable_posts, scorable_posts / posts AS coverage
FROM current_posts GROUP BY CUBE (twitter_query, lang) HAVING count(*) > 0
