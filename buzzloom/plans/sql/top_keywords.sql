-- uses: gold_keywords
SELECT
    twitter_query, entity, count(*) AS posts, avg(score::DOUBLE) AS avg_score,
    (row_number() OVER (PARTITION BY twitter_query ORDER BY count(*) DESC, entity))::INT AS rank
FROM gold_keywords WHERE entity IS NOT NULL GROUP BY twitter_query, entity QUALIFY rank <= 20
