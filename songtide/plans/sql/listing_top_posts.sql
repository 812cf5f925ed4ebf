-- uses: placed_posts
SELECT * FROM placed_posts WHERE place <= 100
