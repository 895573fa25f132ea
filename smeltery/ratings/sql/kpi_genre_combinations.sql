SELECT
    primary_genre, secondary_genre,
    count(DISTINCT movie_id) AS total_movies,
    count(*) AS total_ratings,
    count(DISTINCT user_id) AS unique_users,
    round(avg(rating)::DECIMAL(28, 10), 2)::DOUBLE AS avg_rating,
    round(stddev(rating)::DECIMAL(28, 10), 2)::DOUBLE AS rating_stddev,
    round(avg(if(rating >= 4, 100, 0))::DECIMAL(28, 10), 1)::DOUBLE AS pct_positive,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(28, 10), 2)::DOUBLE AS market_share_pct,
    round(avg_rating / 10 + least(0.06 * log10(total_ratings + 1), 0.3)
        + least(total_movies / 250, 0.2), 3) AS genre_synergy_score
FROM genre_pair_ratings
GROUP BY primary_genre, secondary_genre
HAVING count(*) >= 50
