SELECT
    user_id, movie_id, timestamp_unix,
    strftime(rating_date, '%Y%m%d')::INT AS date_key,
    rating_date,
    rating AS rating_value,
    round(rating)::INT AS rating_star_category,
    if(rating < 3, 'Negative', if(rating < 4, 'Neutral', 'Positive')) AS rating_sentiment
FROM silver_ratings
