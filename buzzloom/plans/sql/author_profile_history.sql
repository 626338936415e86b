-- uses: user_sightings
WITH landings AS (
    SELECT *, to_json([username, name, location, verified::VARCHAR])::VARCHAR AS profile FROM user_sightings
    QUALIFY row_number() OVER (PARTITION BY author_id, landed_at ORDER BY page_id DESC, place DESC) = 1
), changes AS (
    SELECT * FROM landings
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY author_id ORDER BY landed_at)
)
SELECT
    author_id, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY author_id ORDER BY landed_at) AS valid_to,
    username, name, location, verified
FROM changes
