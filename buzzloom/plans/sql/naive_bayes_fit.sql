-- uses: baseline_models
SELECT * EXCLUDE (model) FROM baseline_models WHERE model = 'all' AND occurrences IS NOT NULL
