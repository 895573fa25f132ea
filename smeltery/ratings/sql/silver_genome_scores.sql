SELECT
    *,
    relevance::VARCHAR::DECIMAL(3, 2)::DOUBLE AS relevance_rounded,
    ['very_low', 'low', 'medium', 'high'][1 + len([f FOR f IN [0.2, 0.5, 0.8] IF relevance >= f])]
        AS relevance_category
FROM (SELECT movie_id, tag_id, max(relevance) AS relevance FROM movie_genome_scores GROUP BY ALL)
WHERE movie_id IS NOT NULL AND tag_id IS NOT NULL AND relevance BETWEEN 0 AND 1
