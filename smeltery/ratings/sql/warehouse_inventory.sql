SELECT 'silver' AS layer, 'ratings_silver_genome_scores' AS model, count(*) AS row_count,
    count(DISTINCT movie_id)::BIGINT AS distinct_movies
FROM silver_genome_scores
UNION ALL SELECT 'silver', 'ratings_silver_genome_tags', count(*), NULL
FROM silver_genome_tags
UNION ALL SELECT 'silver', 'ratings_silver_links', count(*), count(DISTINCT movie_id)
FROM silver_links
UNION ALL SELECT 'silver', 'ratings_silver_movies', count(*), count(DISTINCT movie_id)
FROM silver_movies
UNION ALL SELECT 'silver', 'ratings_silver_ratings', count(*), count(DISTINCT movie_id)
FROM silver_ratings
UNION ALL SELECT 'silver', 'ratings_silver_tags', count(*), count(DISTINCT movie_id)
FROM silver_tags
UNION ALL SELECT 'gold', 'ratings_dim_date', count(*), NULL
FROM dim_date
UNION ALL SELECT 'gold', 'ratings_dim_genres', count(*), NULL
FROM genre_attributes
UNION ALL SELECT 'gold', 'ratings_dim_movies', count(*), count(DISTINCT movie_id)
FROM dim_movies
UNION ALL SELECT 'gold', 'ratings_dim_tags', count(*), NULL
FROM tag_attributes
UNION ALL SELECT 'gold', 'ratings_dim_users', count(*), NULL
FROM dim_users
UNION ALL SELECT 'gold', 'ratings_fact_genome_scores', count(*), count(DISTINCT movie_id)
FROM genome_score_attributes
UNION ALL SELECT 'gold', 'ratings_fact_ratings', count(*), count(DISTINCT movie_id)
FROM rating_attributes
UNION ALL SELECT 'gold', 'ratings_fact_user_tags', count(*), count(DISTINCT movie_id)
FROM tag_event_attributes
UNION ALL SELECT 'kpi', 'ratings_kpi_executive_summary', count(*), NULL
FROM kpi_executive_summary
UNION ALL SELECT 'kpi', 'ratings_kpi_genre_combinations', count(*), NULL
FROM kpi_genre_combinations
UNION ALL SELECT 'kpi', 'ratings_kpi_genre_performance', count(*), NULL
FROM kpi_genre_performance
UNION ALL SELECT 'kpi', 'ratings_kpi_movie_performance', count(*), count(DISTINCT movie_id)
FROM kpi_movie_performance
UNION ALL SELECT 'kpi', 'ratings_kpi_tag_analytics', count(*), NULL
FROM kpi_tag_analytics
UNION ALL SELECT 'kpi', 'ratings_kpi_time_series', count(*), NULL
FROM kpi_time_series
UNION ALL SELECT 'kpi', 'ratings_kpi_period_growth', count(*), NULL
FROM kpi_period_growth
UNION ALL SELECT 'kpi', 'ratings_kpi_user_engagement', count(*), NULL
FROM kpi_user_engagement
