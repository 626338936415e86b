-- uses: newest_posts, best_phrases
SELECT twitter_query, day, entity, count(*) AS posts, max(score)::FLOAT AS best_score
FROM newest_posts JOIN best_phrases USING (pk_id) WHERE lang = 'en' AND day IS NOT NULL GROUP BY ALL
