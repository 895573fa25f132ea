SELECT
    g AS genre_name,
    CASE
        WHEN g SIMILAR TO 'Action|Adventure|Thriller|War|Crime' THEN 'Action & Adventure'
        WHEN g SIMILAR TO 'Comedy|Romance|Musical' THEN 'light Entertainment'
        WHEN g SIMILAR TO 'Drama|Film-Noir|Mystery' THEN 'Dramatic & Mysterious'
        WHEN g SIMILAR TO 'Horror|Sci-Fi|Fantasy' THEN 'Speculative Fiction'
        WHEN g SIMILAR TO 'Animation|Children' THEN 'Family & Animation'
        WHEN g SIMILAR TO 'Documentary|Western' THEN 'Documentary & Western'
        ELSE 'Other'
    END AS genre_super_category,
    CASE
        WHEN g SIMILAR TO 'Action|Thriller|Horror|War|Crime' THEN 'High Intensity'
        WHEN g SIMILAR TO 'Drama|Mystery|Film-Noir|Documentary' THEN 'Thoughtful'
        WHEN g SIMILAR TO 'Comedy|Romance|Musical|Animation' THEN 'Feel Good'
        WHEN g SIMILAR TO 'Sci-Fi|Fantasy|Adventure' THEN 'Escapist'
        ELSE 'Mixed'
    END AS genre_mood
FROM (SELECT DISTINCT unnest(genres_array) AS g FROM silver_movies)
