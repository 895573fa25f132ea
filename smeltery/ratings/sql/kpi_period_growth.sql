WITH day AS (
    SELECT
        *,
        unnest(['month', 'quarter']) AS grain,
        unnest([strftime(rating_date, '%Y-%m'), year(rating_date) || '-Q' || quarter(rating_date)])
            AS period
    FROM kpi_time_series
)
SELECT
    grain, period,
    sum(daily_ratings)::BIGINT AS total_ratings,
    sum(daily_active_users)::BIGINT AS active_users_sum,
    round(avg(daily_avg_rating)::DECIMAL(28, 10), 2)::DOUBLE AS avg_rating,
    total_ratings - lag(total_ratings) OVER (PARTITION BY grain ORDER BY period) AS rating_change,
    round((100 * rating_change / (total_ratings - rating_change))::DECIMAL(28, 10), 1)::DOUBLE
        AS rating_change_pct
FROM day
GROUP BY grain, period
