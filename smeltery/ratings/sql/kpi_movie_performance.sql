WITH movie AS (
    SELECT
        movie_id, release_year, primary_genre,
        count(*) AS total_ratings,
        round(avg(rating)::DECIMAL(28, 10), 2)::DOUBLE AS avg_rating,
        round(stddev(rating)::DECIMAL(28, 10), 2)::DOUBLE AS rating_stddev,
        round(avg(if(rating >= 4, 100, 0))::DECIMAL(28, 10), 1)::DOUBLE AS pct_positive_ratings,
        round(avg(if(rating < 3, 100, 0))::DECIMAL(28, 10), 1)::DOUBLE AS pct_negative_ratings,
        (max(rating_date) - min(rating_date))::INT AS rating_span_days
    FROM dim_movies JOIN silver_ratings USING (movie_id)
    GROUP BY ALL
)
SELECT
    *,
    ['Limited (<50)', 'Niche (50+)', 'Moderate (100+)', 'Popular (500+)', 'Very Popular (1K+)',
        'Major Hit (5K+)', 'Blockbuster (10K+)'][
        1 + len([f FOR f IN [50, 100, 500, 1000, 5000, 10000] IF total_ratings >= f])
    ] AS popularity_tier,
    ['Consensus', 'Mixed Reviews', 'Somewhat Controversial', 'Highly Controversial'][
        1 + len([f FOR f IN [1.0, 1.2, 1.5] IF rating_stddev >= f])] AS controversy_level
FROM movie
