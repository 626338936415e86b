-- uses: current_posts
SELECT * FROM current_posts
