SELECT
    user_id,
    rating_count AS total_ratings,
    user_tenure_days AS tenure_days,
    avg_rating AS avg_rating_given,
    rating_stddev,
    ['Harsh Critic', 'Critical Rater', 'Balanced Rater', 'Positive Rater', 'Generous Rater'][
        1 + len([f FOR f IN [2.5, 3.0, 3.5, 4.0] IF avg_rating >= f])] AS rating_behavior_profile,
    ['Consistent', 'Diverse', 'Highly Diverse'][
        1 + len([f FOR f IN [1.0, 1.5] IF rating_stddev >= f])] || ' Tastes' AS taste_diversity,
    round(0.4 * least(log10(rating_count + 1), 3) / 3 + 0.3 * least(user_tenure_days, 3650) / 3650
        + if(last_rating_date >= '2023-10-01', 0.3, 0), 3) AS user_engagement_score
FROM user_360 JOIN dim_users USING (user_id)
