-- uses: baseline_predictions
SELECT * EXCLUDE (model) FROM baseline_predictions WHERE model = 'all'
