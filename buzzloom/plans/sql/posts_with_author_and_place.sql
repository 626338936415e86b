-- uses: newest_posts, author_profiles
WITH latest_places AS (
    SELECT entry.id AS place_id, entry.full_name AS place_name, entry.country_code, entry.place_type
    FROM (
        SELECT landed_at, page_id, unnest(places) AS entry, generate_subscripts(places, 1) AS place FROM landed_includes
    )
    QUALIFY row_number() OVER (PARTITION BY entry.id ORDER BY landed_at DESC, page_id DESC, place DESC) = 1
)
SELECT
    pk_id, twitter_query, author_id, username, verified, followers_count,
    place_id, place_name, country_code, place_type
FROM newest_posts LEFT JOIN author_profiles USING (author_id) LEFT JOIN latest_places USING (place_id)
