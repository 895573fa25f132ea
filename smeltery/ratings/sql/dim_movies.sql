SELECT
    movie_id, title_clean, release_year,
    release_year // 10 * 10 AS release_decade,
    2024 - release_year AS movie_age_years,
    ['Classic Era', 'Golden Age', 'Contemporary Era', 'Digital Era', 'Modern Era'][
        1 + len([f FOR f IN [1960, 1980, 2000, 2020] IF release_year >= f])] AS movie_era,
    genres_array,
    len(genres_array)::INT AS genre_count,
    ifnull(genres_array[1], 'Unknown') AS primary_genre,
    NOT list_has_all(string_split('Action Adventure Animation Children Comedy Crime Documentary '
        || 'Drama Fantasy Film-Noir Horror Musical Mystery Romance Sci-Fi Thriller War Western '
        || 'IMAX', ' '), genres_array) AS has_invalid_genre,
    imdb_id, tmdb_id,
    if(genre_count = 0 OR has_invalid_year OR is_imdb_missing, 'Incomplete', 'Complete')
        AS data_completeness
FROM silver_movies LEFT JOIN silver_links USING (movie_id)
