-- uses: current_posts, baseline_predictions
SELECT
    pk_id, id, post.twitter_query,
    general.label AS class_general_label, 2 AS general_version, own.label AS class_openai, 1 AS technology_version
FROM current_posts AS post
JOIN (FROM baseline_predictions WHERE model = 'later' AND label_set = 'general') AS general USING (pk_id)
JOIN (FROM baseline_predictions WHERE model = 'early' AND label_set <> 'general') AS own USING (pk_id)
