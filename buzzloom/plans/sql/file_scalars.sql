-- Every non-null scalar of every landed post, with its path and kind.
-- uses: parsed_files
SELECT
    query_name, landed_at, file_id, place,
    regexp_replace(substr(node.fullkey, 3), '\[\d+\]', '[]', 'g') AS path,
    CASE node.type WHEN 'UBIGINT' THEN 'BIGINT' ELSE node.type END AS kind
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS post, generate_subscripts(elements, 1) AS place FROM parsed_files
),
    LATERAL json_tree(post) AS node
WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
