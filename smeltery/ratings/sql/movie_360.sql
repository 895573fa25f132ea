SELECT
    movie_id, title_clean, rated.*, tagged.*, scored.*,
    round(ifnull(avg_rating, 0) / 10 + least(0.075 * log10(total_ratings + 1), 0.3)
        + ifnull(avg_genome_relevance, 0) / 5, 3) AS overall_movie_score
FROM dim_movies m, LATERAL (
    SELECT
        count(*) AS total_ratings,
        count(*) FILTER (rating >= 4) AS positive_ratings,
        count(*) FILTER (rating < 3) AS negative_ratings,
        count(DISTINCT user_id) AS unique_raters,
        round(avg(rating)::DECIMAL(28, 10), 2)::DOUBLE AS avg_rating,
        round(stddev(rating)::DECIMAL(28, 10), 2)::DOUBLE AS rating_stddev
    FROM silver_ratings WHERE movie_id = m.movie_id
) rated, LATERAL (
    SELECT
        count(*) AS total_user_tags,
        count(DISTINCT user_id) AS unique_taggers,
        list_sort(list(DISTINCT tag))[:10] AS top_user_tags
    FROM silver_tags WHERE movie_id = m.movie_id
) tagged, LATERAL (
    SELECT
        count(*) AS total_genome_tags,
        count(*) FILTER (relevance_score >= 0.8) AS high_relevance_tags,
        round(avg(relevance_score)::DECIMAL(28, 12), 3)::DOUBLE AS avg_genome_relevance,
        list(struct_pack(tag, relevance_score) ORDER BY relevance_score DESC, tag_id)[:5]
            AS top_genome_tags
    FROM genome_score_attributes WHERE movie_id = m.movie_id
) scored
