-- uses: current_posts, best_phrases
SELECT twitter_query, id, pk_id, text, entity, score::FLOAT AS score
FROM current_posts LEFT JOIN best_phrases USING (pk_id)
WHERE lang = 'en' AND text IS NOT NULL
