WITH genre AS (
    SELECT
        primary_genre AS genre_name,
        count(DISTINCT movie_id) AS total_movies,
        count(DISTINCT movie_id) FILTER (release_year >= 2019) AS movies_last_5yr,
        count(*) AS total_ratings,
        count(DISTINCT user_id) AS unique_users,
        round(avg(rating)::DECIMAL(28, 10), 2) AS mean,
        round(stddev(rating)::DECIMAL(28, 10), 2)::DOUBLE AS rating_stddev,
        round(avg(if(rating >= 4, 100, 0))::DECIMAL(28, 10), 1)::DOUBLE AS pct_positive,
        count(*) FILTER (rating_year >= 2019) AS ratings_last_5yr,
        round((avg(rating) FILTER (rating_year >= 2019))::DECIMAL(28, 10), 2) AS lately
    FROM silver_ratings JOIN dim_movies USING (movie_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (mean, lately),
    mean::DOUBLE AS avg_rating,
    lately::DOUBLE AS avg_rating_last_5yr,
    if(abs(lately - mean) > 0.1, if(lately > mean, 'Improving', 'Declining'), 'Stable')
        AS quality_trend,
    round(0.08 * mean + least(0.05 * log10(total_ratings + 1), 0.3)
        + 0.3 * ratings_last_5yr / total_ratings, 3) AS genre_health_score
FROM genre
