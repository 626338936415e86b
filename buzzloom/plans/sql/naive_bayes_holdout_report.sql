-- uses: baseline_models
WITH examples AS (FROM labelled_posts WHERE text IS NOT NULL AND label IS NOT NULL),
weights AS (FROM baseline_models WHERE model = 'training'),
tests AS (
    SELECT example_id, label_set, text, label AS given FROM examples WHERE labelled_at >= '2024-03-11 00:00:00+00'
),
evidence AS (
    SELECT example_id, label, sum(log_likelihood) AS log_likelihood
    FROM (SELECT *, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]{2,}'))) AS token FROM tests)
    JOIN weights USING (label_set, token) GROUP BY ALL
), assigned AS (
    SELECT label_set, given, label AS chosen
    FROM tests
    LEFT JOIN (SELECT DISTINCT label_set, label, log_prior FROM weights) USING (label_set)
    LEFT JOIN evidence USING (example_id, label)
    QUALIFY row_number() OVER (
        PARTITION BY example_id ORDER BY round(log_prior + coalesce(log_likelihood, 0), 6) DESC, label
    ) = 1
)
SELECT
    label_set, label,
    count(*) FILTER (given = label) AS actual,
    count(*) FILTER (chosen = label) AS predicted,
    count(*) FILTER (given = label AND chosen = label) AS correct,
    correct / nullif(predicted, 0) AS precision,
    correct / nullif(actual, 0) AS recall,
    2 * correct / nullif(actual + predicted, 0) AS f1
FROM (SELECT DISTINCT label_set, label FROM examples) LEFT JOIN assigned USING (label_set)
GROUP BY label_set, label
