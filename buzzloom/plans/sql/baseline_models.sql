-- Naive Bayes weights of every label and token of a set, from all examples and from those before some dates.
WITH examples AS (
    SELECT *, unnest([
        'all',
        CASE WHEN labelled_at < '2024-02-19 00:00:00+00' THEN 'early' END,
        CASE WHEN labelled_at < '2024-03-11 00:00:00+00' THEN 'later' END,
        CASE WHEN labelled_at IS NULL OR labelled_at < '2024-03-11 00:00:00+00' THEN 'training' END
    ]) AS model
    FROM labelled_posts WHERE text IS NOT NULL AND label IS NOT NULL
), counts AS (
    SELECT model, label_set, label, lower(word) AS token, count(*) AS occurrences
    FROM (SELECT *, unnest(regexp_extract_all(text, '[A-Za-z0-9]{2,}')) AS word FROM examples) GROUP BY ALL
), labels AS (
    SELECT
        model, label_set, label, sum(len(regexp_extract_all(text, '[A-Za-z0-9]{2,}'))) AS label_tokens,
        ln(count(*) / sum(count(*)) OVER (PARTITION BY model, label_set)) AS log_prior
    FROM examples WHERE model IS NOT NULL GROUP BY model, label_set, label
), vocabulary AS (
    SELECT model, label_set, token, count(*) OVER (PARTITION BY model, label_set) AS size FROM counts GROUP BY 1, 2, 3
)
SELECT
    model, label_set, label, token, occurrences,
    ln((coalesce(occurrences, 0) + 1) / (label_tokens + size)) AS log_likelihood,
    ln(1 / (label_tokens + size)) AS log_unseen, log_prior
FROM labels LEFT JOIN vocabulary USING (model, label_set) LEFT JOIN counts USING (model, label_set, label, token)
