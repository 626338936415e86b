-- The tokens of every current post in reading order.
-- uses: current_posts
SELECT pk_id, twitter_query, lang, lower(unnest(words)) AS token, generate_subscripts(words, 1) AS place
FROM (SELECT *, regexp_extract_all(text, '[A-Za-z0-9]{2,}') AS words FROM current_posts)
