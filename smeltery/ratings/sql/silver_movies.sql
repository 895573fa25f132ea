WITH fullest AS (
    SELECT DISTINCT ON (movie_id)
        movie_id,
        regexp_replace(ifnull(title, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name,
        regexp_replace(ifnull(genres, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS listed
    FROM movie_catalog
    WHERE source_file = 'movies.csv' AND movie_id IS NOT NULL
    ORDER BY length(name) DESC, length(listed) DESC, name, listed
), endings (kind, work, pattern) AS (VALUES
    ('double_paren', 'Movie', '\(\d{4}\)\)$'),
    ('endash_range', 'TV Series', '\(\d{4}[–—]\s?\d{0,4}\)$'),
    ('hyphen_range', 'TV Series', '\(\d{4}-\d{0,4}\)$'),
    ('standard_year', 'Movie', '\(\d{4}\)$')
), matched AS (
    SELECT *, ifnull(regexp_extract(name, pattern), '') AS ending, try_cast(ending[2:5] AS INT) AS y
    FROM fullest LEFT JOIN endings ON regexp_matches(name, pattern)
)
SELECT
    movie_id,
    nullif(name, '') AS title,
    regexp_replace(left(title, length(title) - length(ending)), '[\s\pZ]+$', '') AS title_clean,
    ifnull(kind, 'no_year') AS year_pattern_type,
    if(y BETWEEN 1800 AND 2029, y, NULL) AS release_year,
    y IS DISTINCT FROM release_year AS has_invalid_year,
    ifnull(work, 'Unknown') AS content_type,
    if(listed IN ('', '(no genres listed)'), [], string_split(listed, '|')) AS genres_array
FROM matched
