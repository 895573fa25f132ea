SELECT
    md5(review_id) AS review_key,
    *,
    (review_answer_timestamp::DATE - review_creation_date::DATE)::INT AS response_time_days,
    ['Negative', 'Negative', 'Neutral', 'Positive', 'Positive'][review_score] AS review_sentiment
FROM silver_reviews
