-- uses: post_versions, newest_posts
WITH last_day AS (SELECT timezone('UTC', date_trunc('day', timezone('UTC', max(landed_at)))) AS start FROM raw_posts),
threads AS (SELECT pk_id, min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM post_versions GROUP BY 1)
SELECT
    newest_posts.* EXCLUDE (landed_at, place_id, entities, utc_time, day, week_start, engagement),
    CASE
        WHEN first_landed >= (FROM last_day) THEN 'inserted'
        WHEN landed_at >= (FROM last_day) THEN 'updated'
        WHEN last_landed >= (FROM last_day) THEN 'stale'
        ELSE 'untouched'
    END AS action
FROM newest_posts JOIN threads USING (pk_id)
