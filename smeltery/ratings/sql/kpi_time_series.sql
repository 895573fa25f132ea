WITH day AS (
    SELECT
        rating_date,
        isodow(rating_date) > 5 AS is_weekend,
        count(*) AS n,
        count(DISTINCT user_id) AS daily_active_users,
        count(DISTINCT movie_id) AS daily_unique_movies,
        round(avg(rating)::DECIMAL(28, 10), 2)::DOUBLE AS daily_avg_rating
    FROM silver_ratings
    GROUP BY rating_date
), looking_back AS (
    SELECT
        *,
        list_reverse(list(n) OVER recent) AS counts,
        list_reverse(list(daily_avg_rating) OVER recent) AS means,
        round(list_avg(counts[:7])::DECIMAL(28, 10), 1) AS short,
        round(list_avg(counts)::DECIMAL(28, 10), 1) AS long
    FROM day
    WINDOW recent AS (ORDER BY rating_date ROWS 29 PRECEDING)
)
SELECT
    * EXCLUDE (counts, means, short, long) RENAME (n AS daily_ratings),
    short::DOUBLE AS ma_7day_ratings,
    long::DOUBLE AS ma_30day_ratings,
    round(list_avg(means[:7])::DECIMAL(28, 10), 2)::DOUBLE AS ma_7day_avg_rating,
    n - counts[2] AS dod_rating_change,
    n - counts[8] AS wow_rating_change,
    round((100 * n / counts[2] - 100)::DECIMAL(28, 10), 1)::DOUBLE AS dod_rating_change_pct,
    round((100 * n / counts[8] - 100)::DECIMAL(28, 10), 1)::DOUBLE AS wow_rating_change_pct,
    if(abs(short - long) <= 0.05 * long, 'Stable',
        if(short < long, 'Downward', if(short > 1.1 * long, 'Strong Upward', 'Upward')))
        AS trend_direction
FROM looking_back
