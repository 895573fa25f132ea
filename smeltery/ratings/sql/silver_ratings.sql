SELECT
    user_id, movie_id, timestamp_unix,
    rating::VARCHAR::DECIMAL(2, 1) AS rating,
    make_timestamp(timestamp_unix * 1000000) AS rating_datetime,
    rating_datetime::DATE AS rating_date,
    year(rating_date)::INT AS rating_year,
    month(rating_date)::INT AS rating_month,
    day(rating_date)::INT AS rating_day,
    dayname(rating_date) AS rating_day_of_week
FROM quality_status
WHERE data_quality_status = 'VALID'
