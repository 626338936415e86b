-- uses: user_sightings
SELECT
    * EXCLUDE (landed_at, page_id, place),
    min(landed_at) OVER author AS first_seen, landed_at AS last_seen, count(*) OVER author AS sightings
FROM user_sightings
WINDOW author AS (PARTITION BY author_id)
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY landed_at DESC, page_id DESC, place DESC) = 1
