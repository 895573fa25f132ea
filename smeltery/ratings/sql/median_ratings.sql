WITH member (scope, group_name, rating) AS (
    SELECT 'movie', movie_id::VARCHAR, rating FROM silver_ratings JOIN dim_movies USING (movie_id)
    UNION ALL
    SELECT 'genre', primary_genre, rating FROM silver_ratings JOIN dim_movies USING (movie_id)
    UNION ALL
    SELECT 'pair', primary_genre || ' + ' || secondary_genre, rating FROM genre_pair_ratings
)
SELECT scope, group_name, count(*) AS total_ratings, quantile_disc(rating, 0.5) AS rating_median
FROM member
GROUP BY scope, group_name
HAVING scope != 'pair' OR count(*) >= 50
