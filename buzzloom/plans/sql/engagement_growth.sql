WITH days AS (SELECT DISTINCT query_name, id, snapshot_date, created_at, public_metrics.* FROM snapshot_posts)
SELECT
    later.query_name, later.id, later.snapshot_date,
    (later.snapshot_date - earlier.snapshot_date)::INT AS days_between,
    (later.snapshot_date - timezone('UTC', later.created_at)::DATE)::INT AS age_days,
    later.impression_count - earlier.impression_count AS impressions_gained,
    later.like_count - earlier.like_count AS likes_gained,
    later.retweet_count - earlier.retweet_count AS reposts_gained
FROM days AS later
ASOF JOIN days AS earlier
    ON later.query_name = earlier.query_name AND later.id = earlier.id AND later.snapshot_date > earlier.snapshot_date
