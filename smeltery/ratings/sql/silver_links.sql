SELECT DISTINCT ON (movie_id)
    movie_id,
    c.imdb_id::VARCHAR AS imdb_id_raw,
    'tt' || lpad(imdb_id_raw, 7, '0') AS imdb_id,
    try_cast(round(c.tmdb_id) AS BIGINT) AS tmdb_id,
    c.imdb_id IS NULL AS is_imdb_missing,
    try_cast(round(c.tmdb_id) AS BIGINT) IS NULL AS is_tmdb_missing
FROM movie_catalog c
WHERE source_file = 'links.csv' AND movie_id IS NOT NULL
ORDER BY c.imdb_id IS NULL, c.tmdb_id IS NULL, c.imdb_id, c.tmdb_id
