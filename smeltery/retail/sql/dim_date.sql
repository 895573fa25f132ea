SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d::DATE AS date_day,
    year(d)::INT AS year,
    quarter(d)::INT AS quarter,
    month(d)::INT AS month,
    day(d)::INT AS day,
    strftime(d, '%w')::INT AS day_of_week,
    strftime(d, '%a') AS day_name,
    strftime(d, '%b') AS month_name,
    strftime(d, '%V')::INT AS week_of_year,
    isodow(d) > 5 AS is_weekend,
    'Q' || quarter(d) AS quarter_name,
    (SELECT count(*) FROM silver_orders WHERE order_purchase_timestamp::DATE = d) AS order_count
FROM generate_series(DATE '2016-01-01', DATE '2025-12-30', INTERVAL 1 DAY) days (d)
