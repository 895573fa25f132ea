WITH given AS (
    SELECT movie_id, rating, count(*) AS ratings FROM silver_ratings GROUP BY ALL
), tagged AS (
    SELECT tag, movie_id, count(*) AS events FROM silver_tags GROUP BY ALL
)
SELECT
    tag AS tag_name,
    round((sum(rating * ratings * events) / sum(ratings * events))::DECIMAL(28, 12), 2)::DOUBLE
        AS avg_rating_tagged_movies,
    ifnull(sum(ratings), 0)::BIGINT AS ratings_for_tagged_movies,
    row_number() OVER (ORDER BY -avg_rating_tagged_movies, tag) AS rank_by_quality
FROM tagged LEFT JOIN given USING (movie_id)
GROUP BY tag
