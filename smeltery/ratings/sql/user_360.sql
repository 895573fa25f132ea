WITH rater AS (
    SELECT
        user_id,
        count(*) AS rating_count,
        round(avg(rating)::DECIMAL(28, 10), 2)::DOUBLE AS avg_rating,
        round(stddev(rating)::DECIMAL(28, 10), 2)::DOUBLE AS rating_stddev,
        count(*) FILTER (rating >= 4) AS positive_count,
        count(*) FILTER (floor(rating) = 3) AS neutral_count,
        count(*) FILTER (rating < 3) AS negative_count,
        count(*) FILTER (rating_date >= '2024-08-31') AS ratings_last_30d,
        count(*) FILTER (rating_date >= '2024-07-02') AS ratings_last_90d,
        count(*) FILTER (rating_date >= '2023-10-01') AS ratings_last_year
    FROM silver_ratings
    GROUP BY user_id
), taste AS (
    SELECT user_id, {
        genre: primary_genre,
        rating_count: count(*),
        avg_rating: round(avg(rating)::DECIMAL(28, 10), 2)::DOUBLE
    } AS entry
    FROM silver_ratings JOIN dim_movies USING (movie_id)
    GROUP BY user_id, primary_genre
)
SELECT *
FROM rater, LATERAL (
    SELECT list(entry ORDER BY -entry.rating_count, entry.genre)[:5] AS top_genres
    FROM taste WHERE user_id = rater.user_id
), LATERAL (
    SELECT
        count(*) AS total_tags_applied,
        count(DISTINCT movie_id) AS movies_tagged,
        count(DISTINCT tag) AS unique_tags_used,
        list_sort(list(DISTINCT tag))[:10] AS favorite_tags
    FROM silver_tags WHERE user_id = rater.user_id
)
