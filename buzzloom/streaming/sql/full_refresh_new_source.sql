-- A post has a keyword row for each of up to five phrases whose cosine is defined, and at least one row.
-- uses: post_versions
WITH posts AS (
    SELECT * FROM (SELECT *, unnest(['before', 'after']) AS stage FROM post_versions)
    WHERE pk_id IS NOT NULL AND (stage = 'after' OR twitter_query = 'kilnworks')
    QUALIFY row_number() OVER (PARTITION BY stage, pk_id ORDER BY id::BIGINT DESC, landed_at DESC, twitter_query) = 1
), tokens AS (
    SELECT text, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT text, regexp_extract_all(text, '[A-Za-z0-9]{2,}') AS words FROM posts)
), coordinates AS (
    SELECT text, word, place, unnest(embedding::DOUBLE[]) AS value, generate_subscripts(embedding, 1) AS axis
    FROM tokens JOIN word_vectors USING (word)
), defined AS (
    SELECT text, [
        CASE WHEN value <> 0 THEN word END,
        CASE WHEN value + lead(value) OVER reading <> 0 THEN word || ' ' || lead(word) OVER reading END
    ] AS phrases
    FROM coordinates
    WHERE text IN (SELECT text FROM coordinates GROUP BY text, axis HAVING sum(value) <> 0)
    WINDOW reading AS (PARTITION BY text, axis ORDER BY place)
), counted AS (
    SELECT text, count(DISTINCT phrase) AS phrases
    FROM (SELECT text, unnest(phrases) AS phrase FROM defined) GROUP BY ALL
), stored AS (
    SELECT 'silver' AS table_name, twitter_query, stage, 1 AS rows FROM posts
    UNION ALL
    SELECT 'keywords', twitter_query, stage, least(5, greatest(1, phrases))
    FROM posts LEFT JOIN counted USING (text) WHERE lang = 'en' AND text IS NOT NULL
    UNION ALL
    SELECT *, unnest(['kilnworks', 'hailstone']), NULL, 0 FROM (VALUES ('silver'), ('keywords'))
)
SELECT
    table_name, twitter_query,
    sum(CASE WHEN stage = 'before' THEN rows ELSE 0 END)::BIGINT AS rows_before,
    sum(CASE WHEN stage = 'after' THEN rows ELSE 0 END)::BIGINT AS rows_after
FROM stored GROUP BY ALL
