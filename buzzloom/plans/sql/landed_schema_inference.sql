-- uses: file_scalars
SELECT
    query_name, path,
    CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double' ELSE 'string' END AS data_type,
    count(DISTINCT (file_id, place)) AS posts,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM file_scalars GROUP BY query_name, path
