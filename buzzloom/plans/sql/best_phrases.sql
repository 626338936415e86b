-- The five phrases of every current post whose vectors are closest to the post's.
-- uses: post_tokens
WITH known AS (
    SELECT pk_id, place, token, embedding::DOUBLE[] AS vector FROM post_tokens JOIN word_vectors ON word = token
), wholes AS (
    SELECT pk_id, list(mean ORDER BY axis) AS whole
    FROM (
        SELECT pk_id, axis, avg(coordinate) AS mean
        FROM (SELECT pk_id, unnest(vector) AS coordinate, generate_subscripts(vector, 1) AS axis FROM known)
        GROUP BY ALL
    ) GROUP BY pk_id
), candidates AS (
    SELECT pk_id, token AS entity, vector FROM known
    UNION
    SELECT pk_id, token || ' ' || next_token, [(pair[1] + pair[2]) / 2 FOR pair IN list_zip(vector, next_vector)]
    FROM (
        SELECT *, lead(token) OVER post AS next_token, lead(vector) OVER post AS next_vector
        FROM known WINDOW post AS (PARTITION BY pk_id ORDER BY place)
    ) WHERE next_token IS NOT NULL
)
SELECT
    pk_id, entity,
    round(list_dot_product(vector, whole) / sqrt(list_dot_product(vector, vector) * list_dot_product(whole, whole)), 4)
        + 0.0 AS score
FROM candidates JOIN wholes USING (pk_id)
WHERE list_dot_product(vector, vector) > 0 AND list_dot_product(whole, whole) > 0
QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY score DESC, entity) <= 5
