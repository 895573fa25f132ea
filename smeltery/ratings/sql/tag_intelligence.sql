WITH mention AS (
    SELECT tag, user_id, movie_id AS tagged, tagged_date FROM silver_tags
    UNION ALL BY NAME
    SELECT tag, movie_id AS scored, relevance_score FROM genome_score_attributes
)
SELECT
    tag AS tag_name,
    count(tagged) AS user_tag_uses,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT tagged) AS unique_movies_tagged,
    min(tagged_date) AS first_used,
    max(tagged_date) AS last_used,
    count(*) FILTER (tagged_date >= '2023-10-01') AS uses_last_year,
    count(*) FILTER (tagged_date >= '2024-07-02') AS uses_last_90d,
    count(scored) AS genome_tag_uses,
    count(DISTINCT scored) AS genome_movie_count,
    count(*) FILTER (relevance_score >= 0.8) AS high_relevance_count,
    round(avg(relevance_score)::DECIMAL(28, 12), 3)::DOUBLE AS genome_avg_relevance,
    row_number() OVER (ORDER BY -user_tag_uses, tag) AS rank_by_usage,
    row_number() OVER (ORDER BY -unique_movies_tagged, tag) AS rank_by_coverage,
    round(least(log10(user_tag_uses + 1) / 10, 0.3) + 0.4 * ifnull(genome_avg_relevance, 0)
        + least(0.003 * unique_movies_tagged, 0.3), 3) AS tag_quality_score
FROM mention
WHERE tag IS NOT NULL
GROUP BY tag
