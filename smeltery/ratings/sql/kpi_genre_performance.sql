SELECT
    genre_name, total_ratings, avg_rating, genre_health_score,
    round((100 * total_ratings / sum(total_ratings) OVER ())::DECIMAL(28, 10), 2)::DOUBLE
        AS market_share_pct,
    (rank() OVER (ORDER BY -avg_rating, genre_name))::INT AS rank_quality,
    (rank() OVER (ORDER BY -total_ratings, genre_name))::INT AS rank_popularity,
    (rank() OVER (ORDER BY -total_movies, genre_name))::INT AS rank_content_volume,
    (rank() OVER (ORDER BY -unique_users, genre_name))::INT AS rank_audience_reach,
    ['Declining', 'Struggling', 'Moderate', 'Healthy', 'Thriving'][
        1 + len([f FOR f IN [0.2, 0.4, 0.6, 0.8] IF genre_health_score >= f])] AS health_category,
    ['Dogs (Lower Quality, Low Volume)', 'Cash Cows (Lower Quality, High Volume)',
        'Question Marks (High Quality, Low Volume)', 'Stars (High Quality, High Volume)'][
        1 + 2 * (avg_rating >= 3.7)::INT + (total_ratings >= 500000)::INT] AS strategic_position
FROM genre_analysis
