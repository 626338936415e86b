-- uses: newest_posts
WITH sides AS (
    SELECT author_id, week_start, if(count(DISTINCT twitter_query) = 2, 'both', min(twitter_query)) AS side
    FROM newest_posts WHERE author_id IS NOT NULL AND week_start IS NOT NULL GROUP BY ALL
)
SELECT
    week_start,
    count(*) FILTER (side = 'kilnworks') AS only_kilnworks,
    count(*) FILTER (side = 'hailstone') AS only_hailstone,
    count(*) FILTER (side = 'both') AS both_technologies,
    count(*) FILTER (earlier IS NULL) AS new_authors,
    count(*) FILTER (side = 'kilnworks' AND earlier = 'hailstone') AS to_kilnworks,
    count(*) FILTER (side = 'hailstone' AND earlier = 'kilnworks') AS to_hailstone
FROM (SELECT *, lag(side) OVER (PARTITION BY author_id ORDER BY week_start) AS earlier FROM sides)
GROUP BY week_start
