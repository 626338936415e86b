-- uses: post_versions
SELECT * EXCLUDE (landed_at, place_id, entities) FROM post_versions
