-- uses: baseline_predictions
SELECT twitter_query, label_set, earlier.label AS old_label, later.label AS new_label, count(*) AS posts
FROM baseline_predictions AS earlier JOIN baseline_predictions AS later USING (pk_id, twitter_query, label_set)
WHERE earlier.model = 'early' AND later.model = 'all' GROUP BY ALL
