SELECT
    movie_id, tag_id, tag,
    relevance AS relevance_score,
    ['Marginally', 'Slightly', 'Somewhat', 'Moderately', 'Very', 'Highly', 'Extremely'][
        1 + len([f FOR f IN [0.2, 0.3, 0.5, 0.7, 0.8, 0.9] IF relevance >= f])
    ] || ' Relevant' AS relevance_detail_category,
    list_max([n / 10 FOR n IN range(11) IF n / 10 <= relevance]) AS relevance_band,
    (relevance >= 0.8)::INT AS is_highly_relevant,
    (relevance >= 0.5)::INT AS is_medium_relevant,
    (relevance < 0.2)::INT AS is_lowly_relevant
FROM silver_genome_scores LEFT JOIN silver_genome_tags USING (tag_id)
