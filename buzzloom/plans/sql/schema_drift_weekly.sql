-- uses: file_scalars
WITH fields AS (
    SELECT
        query_name, date_trunc('week', timezone('UTC', landed_at))::DATE AS week_start, path,
        CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double' ELSE 'string' END AS data_type,
        dense_rank() OVER (PARTITION BY query_name ORDER BY week_start) AS week_no
    FROM file_scalars GROUP BY 1, 2, 3
)
SELECT
    query_name, week_start, path,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
    old_type, new_type
FROM (SELECT query_name, path, week_no + 1 AS week_no, data_type AS old_type FROM fields)
FULL JOIN (SELECT query_name, path, week_no, data_type AS new_type FROM fields) USING (query_name, path, week_no)
JOIN (SELECT DISTINCT query_name, week_no, week_start FROM fields) USING (query_name, week_no)
WHERE week_no > 1 AND old_type IS DISTINCT FROM new_type
