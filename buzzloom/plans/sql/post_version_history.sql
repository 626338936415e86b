-- uses: post_versions
WITH collected AS (
    SELECT * FROM post_versions WHERE pk_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pk_id, id ORDER BY landed_at DESC, twitter_query) = 1
)
SELECT
    pk_id, id, twitter_query,
    (row_number() OVER thread)::INT AS version_no,
    created_at AS valid_from,
    lead(created_at) OVER thread AS valid_to,
    lead(id) OVER thread IS NULL AS is_current,
    text,
    version_no > 1 AND text IS DISTINCT FROM lag(text) OVER thread AS text_changed
FROM collected
WINDOW thread AS (PARTITION BY pk_id ORDER BY id::BIGINT)
