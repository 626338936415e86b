-- uses: newest_posts
SELECT * EXCLUDE (landed_at, place_id, entities, utc_time, day, week_start, engagement) FROM newest_posts
