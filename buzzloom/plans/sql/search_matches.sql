-- Texts and terms are reduced to their words between single spaces, so a term matches as a substring.
WITH terms AS (
    SELECT query_name, unnest(parts) AS term, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT query_name, regexp_extract_all(coalesce(expression, query_name), '(?:"[^"]*"?|[^ "])+') AS parts
        FROM search_queries
    )
), numbered AS (
    SELECT *, count_if(term = 'OR') OVER (PARTITION BY query_name ORDER BY place) AS alternative FROM terms
), alternatives AS (
    SELECT query_name, list({
        'words': array_to_string(regexp_extract_all(
            translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\pL\p{Nd}_]+'), ' '),
        'is_tag': starts_with(ltrim(term, '"'), '#')
    }) AS wanted
    FROM numbered WHERE term <> 'OR' GROUP BY query_name, alternative
), posts AS (
    SELECT
        id, created_at, text,
        ' ' || array_to_string(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '#?[\pL\p{Nd}_]+'), ' ')
            || ' ' AS tagged
    FROM feed_posts
    WHERE NOT coalesce(list_contains([link.type FOR link IN referenced_tweets], 'retweeted'), false)
)
SELECT DISTINCT query_name, id, created_at, text
FROM posts JOIN alternatives ON list_bool_and([
    coalesce(term.words <> '' AND CASE
        WHEN term.is_tag THEN regexp_matches(tagged, '#' || replace(term.words, ' ', ' #?') || ' ')
        ELSE contains(replace(tagged, '#', ''), ' ' || term.words || ' ')
    END, false)
    FOR term IN wanted
])
