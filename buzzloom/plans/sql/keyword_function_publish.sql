-- uses: current_posts, best_phrases
WITH encoded AS (
    SELECT pk_id, string_agg(
        '{''entity'': ''' || entity || ''', ''score'': ' || regexp_replace(printf('%.4f', score), '0{1,3}$', '') || '}',
        ', ' ORDER BY score DESC, entity
    ) AS keywords
    FROM best_phrases GROUP BY pk_id
)
SELECT pk_id, twitter_query, CASE WHEN text IS NOT NULL THEN coalesce(keywords, '') END AS keywords
FROM current_posts LEFT JOIN encoded USING (pk_id)
