WITH review AS (
    SELECT order_id AS o, review_score AS s, response_time_days FROM fact_reviews
), counted AS (
    SELECT
        count(DISTINCT o) AS total_reviews,
        round(avg(s)::DECIMAL(28, 10), 2)::DOUBLE AS avg_review_score,
        sum((s > 3)::INT)::BIGINT AS total_positive_reviews,
        sum((s < 3)::INT)::BIGINT AS total_negative_reviews,
        round(avg(response_time_days)::DECIMAL(28, 10), 1)::DOUBLE AS avg_review_response_time_days,
        count(DISTINCT o) FILTER (s > 3) AS positive_sentiment_count,
        count(DISTINCT o) FILTER (s = 3) AS neutral_sentiment_count,
        count(DISTINCT o) FILTER (s < 3) AS negative_sentiment_count
    FROM review
), parts AS (
    SELECT
        count(DISTINCT o) FILTER (s = 5) AS five_star_percentage,
        count(DISTINCT o) FILTER (s = 4) AS four_star_percentage,
        count(DISTINCT o) FILTER (s = 3) AS three_star_percentage,
        count(DISTINCT o) FILTER (s = 2) AS two_star_percentage,
        count(DISTINCT o) FILTER (s = 1) AS one_star_percentage,
        count(*) FILTER (s > 3) AS positive_review_rate,
        count(*) FILTER (s < 3) AS negative_review_rate
    FROM review
)
SELECT
    counted.*,
    round((100 * COLUMNS(parts.*) / nullif(total_reviews, 0))::DECIMAL(28, 10), 2)::DOUBLE
FROM counted POSITIONAL JOIN parts
