-- uses: parsed_files
WITH kept AS (
    SELECT query_name, timezone('UTC', landed_at)::DATE AS day, post ->> 'id' AS id, post
    FROM (
        SELECT * EXCLUDE (elements), unnest(elements) AS post, generate_subscripts(elements, 1) AS place FROM parsed_files
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_name, day, id ORDER BY landed_at DESC, file_id DESC, place DESC) = 1
), layouts AS (
    SELECT query_name, day, list_sort(list_distinct(flatten(list(json_keys(post, '$.public_metrics'))))) AS names
    FROM kept GROUP BY ALL
)
SELECT
    query_name, day, id, nullif(post ->> 'text', '') AS text,
    list_transform(names, lambda name: {
        'name': name, 'value': try_cast(regexp_extract(post -> 'public_metrics' -> name, '^-?\d+$') AS BIGINT)
    }) AS metrics,
    (SELECT count(*) FROM json_tree(post) WHERE type NOT IN ('OBJECT', 'ARRAY', 'NULL')) AS scalar_values
FROM kept JOIN layouts USING (query_name, day)
