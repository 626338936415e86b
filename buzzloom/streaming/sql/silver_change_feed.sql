-- uses: post_versions
WITH landings AS (
    SELECT * FROM post_versions WHERE pk_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pk_id, landed_at ORDER BY id::BIGINT DESC, twitter_query) = 1
), compared AS (
    SELECT *, max(id::BIGINT) OVER (
        PARTITION BY pk_id ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM landings
)
SELECT
    pk_id, landed_at,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN id::BIGINT > earlier THEN 'edit' ELSE 'refresh' END AS change_type,
    id, earlier::VARCHAR AS previous_id, twitter_query, lang, text, like_count
FROM compared
WHERE earlier IS NULL OR id::BIGINT >= earlier
