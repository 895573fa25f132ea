SELECT
    review_id, order_id, review_score, review_creation_date, review_sentiment,
    response_time_days AS time_to_review,
    (SELECT count(*) FROM fact_reviews WHERE review_score IN (1, 2)) AS n_negative_reviews,
    (SELECT count(*) FROM fact_reviews WHERE review_score IN (4, 5)) AS n_positive_reviews
FROM fact_reviews
