WITH rater AS (
    SELECT user_id, min(rating_date) AS since, max(rating_date) AS until, count(*) AS n,
        count(DISTINCT movie_id) AS movies, (DATE '2024-09-30' - until)::INT AS idle
    FROM silver_ratings
    GROUP BY user_id
)
SELECT
    user_id,
    since AS first_rating_date,
    until AS last_rating_date,
    (until - since)::INT AS user_tenure_days,
    idle AS days_since_last_activity,
    n AS lifetime_rating_count,
    movies AS lifetime_movies_count,
    round((n / nullif(until - since, 0))::DECIMAL(28, 10), 2)::DOUBLE AS avg_ratings_per_day,
    ['Light', 'Casual', ' Regular', 'Heavy', 'Power', 'Super Power'][
        1 + len([f FOR f IN [20, 100, 500, 1000, 2000] IF n >= f])] || ' User' AS user_type,
    ['Active (30d)', 'Recent (90d)', 'Occasional (1yr)', 'Dormant (2yr)', 'Inactive (2+yr)'][
        1 + len([c FOR c IN [30, 90, 365, 730] IF idle > c])] AS activity_status,
    strftime(since, 'Cohort %Y') AS user_cohort
FROM rater
