-- Each English post's best label in its two sets, under the model of all examples and those of the earlier ones.
-- uses: current_posts, post_tokens, baseline_models
WITH cases AS (
    SELECT *, unnest(['all', 'early', 'later']) AS model
    FROM (
        SELECT pk_id, twitter_query, text, unnest(['general', twitter_query]) AS label_set
        FROM current_posts WHERE lang = 'en'
    )
), evidence AS (
    SELECT pk_id, model, label_set, label, sum(log_likelihood) AS log_likelihood
    FROM cases JOIN post_tokens USING (pk_id) JOIN baseline_models USING (model, label_set, token) GROUP BY ALL
), best AS (
    SELECT pk_id, model, label_set, label, round(log_prior + coalesce(log_likelihood, 0), 6) AS score
    FROM cases
    JOIN (SELECT DISTINCT model, label_set, label, log_prior FROM baseline_models) USING (model, label_set)
    LEFT JOIN evidence USING (pk_id, model, label_set, label)
    WHERE text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pk_id, model, label_set ORDER BY score DESC, label) = 1
)
SELECT model, pk_id, label_set, twitter_query, label, score FROM cases LEFT JOIN best USING (pk_id, model, label_set)
