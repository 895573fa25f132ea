WITH listed AS (
    SELECT movie_id, unnest(genres_array) AS name, generate_subscripts(genres_array, 1) AS place
    FROM silver_movies
)
SELECT
    least(a.name, b.name) AS primary_genre,
    greatest(a.name, b.name) AS secondary_genre,
    movie_id, user_id, rating
FROM listed a JOIN listed b USING (movie_id) JOIN silver_ratings USING (movie_id)
WHERE a.place < b.place
