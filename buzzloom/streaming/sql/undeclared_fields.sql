-- The fields that the growing schema picks up, as far as the files give each of them a single type.
-- uses: file_posts
SELECT
    file_id, query_name, id,
    post ->> 'source' AS source,
    like_count,
    try_cast(regexp_extract(post -> '$.public_metrics.bookmark_count', '^-?\d+$') AS BIGINT) AS bookmark_count,
    (post -> '$.edit_controls.edits_remaining')::BIGINT AS edits_remaining,
    (post -> '$.attachments.media_keys')::VARCHAR[] AS media_keys,
    (post -> '$.withheld.country_codes')::VARCHAR[] AS country_codes,
    (post -> '$.geo.coordinates.coordinates')::DOUBLE[] AS coordinates,
    list_transform((post -> 'context_annotations')::JSON[], lambda entry: entry ->> '$.entity.name') AS annotations
FROM file_posts
