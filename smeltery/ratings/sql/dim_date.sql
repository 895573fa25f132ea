WITH days AS (
    SELECT unnest(generate_series(DATE '1995-01-01', DATE '2029-09-30', INTERVAL 1 DAY))::DATE AS d
)
SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d AS date_day,
    strftime(d, '%Y-%m') AS year_month,
    year(d) || '-Q' || quarter(d) AS year_quarter,
    dayname(d) AS day_name,
    dayofweek(d)::INT + 1 AS day_of_week_num,
    strftime(d, '%U')::INT AS week_of_year,
    d - isodow(d)::INT + 1 AS week_start_date,
    last_day(d) AS month_end_date,
    last_day(make_date(year(d), quarter(d) * 3, 1)) AS quarter_end_date,
    (d - DATE '2024-09-30')::INT AS days_from_today,
    floor((d - DATE '2024-09-29') / 7)::INT AS weeks_from_today,
    date_diff('month', DATE '2024-09-30', d)::INT AS months_from_today,
    isodow(d) > 5 AS is_weekend,
    ['Winter', 'Spring', 'Summer', 'Fall'][1 + month(d) % 12 // 3] AS season,
    CASE
        WHEN d > '2024-09-30' THEN 'This Week'
        WHEN d = '2024-09-30' THEN 'Today'
        WHEN d = '2024-09-29' THEN 'Yesterday'
        WHEN d >= '2024-09-23' THEN 'Last Week'
        WHEN year(d) < 2024 THEN 'Historical'
        ELSE ifnull(
            MAP {9: 'This Month', 8: 'Last Month', 7: 'This Quarter'}[month(d)], 'This Year')
    END AS period_label,
    (SELECT count(*) FROM silver_ratings WHERE rating_date = d) AS rating_count
FROM days
