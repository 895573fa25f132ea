WITH rating AS (
    SELECT *, DATE '2024-09-30' - rating_date AS age, min(age) OVER () AS least_age
    FROM silver_ratings
), platform AS (
    SELECT
        count(DISTINCT user_id) AS total_users,
        count(DISTINCT movie_id) AS total_movies,
        count(*) AS total_ratings,
        round(avg(rating.rating)::DECIMAL(28, 10), 2)::DOUBLE AS overall_avg_rating,
        min(rating_date) AS platform_start_date,
        max(rating_date) AS platform_last_date,
        nullif(count(*) FILTER (age = least_age AND age <= 30), 0) AS latest_daily_ratings,
        count(DISTINCT user_id) FILTER (age <= 30) AS active_users_30d,
        count(DISTINCT user_id) FILTER (age <= 90) AS active_users_90d,
        round((avg(rating.rating) FILTER (age <= 30))::DECIMAL(28, 10), 2)::DOUBLE
            AS avg_rating_30d,
        round((100 * active_users_30d / nullif(total_users, 0))::DECIMAL(28, 10), 2)::DOUBLE
            AS pct_users_active_30d
    FROM rating
), content AS (
    SELECT
        count(*) FILTER (avg_rating >= 4) AS high_quality_movies,
        count(*) FILTER (total_ratings > 4999) AS blockbuster_movies,
        count(*) FILTER (total_ratings BETWEEN 1000 AND 4999) AS very_popular_movies
    FROM kpi_movie_performance
), leaders AS (
    SELECT
        list(g ORDER BY -total_ratings, genre_name)[:10] AS top_10_genres_by_volume,
        list(g ORDER BY -avg_rating, genre_name)[:10] AS top_10_genres_by_quality
    FROM (SELECT genre_name, total_ratings, avg_rating, genre_health_score FROM genre_analysis) g
)
SELECT * FROM platform POSITIONAL JOIN content POSITIONAL JOIN leaders
