WITH tag AS (
    SELECT *, user_tag_uses AS uses, if(uses < 100, 'Niche', 'Popular') AS reach,
        genome_avg_relevance >= 0.7 AS relevant
    FROM tag_intelligence
)
SELECT
    tag_name, user_tag_uses,
    round((uses / nullif(unique_users, 0))::DECIMAL(28, 10), 1)::DOUBLE AS avg_uses_per_user,
    round((100 * uses_last_year / nullif(uses, 0))::DECIMAL(28, 10), 1)::DOUBLE
        AS pct_uses_last_year,
    (DATE '2024-09-30' - last_used)::INT AS days_since_last_use,
    reach || if(relevant IS NULL, ' (No Genome Data)',
        if(relevant = (reach = 'Popular'), ' & ', ' but ')
            || if(relevant, '', 'Less ') || 'Relevant'
    ) AS tag_performance_segment,
    CASE
        WHEN last_used IS NULL THEN 'Genome Only'
        WHEN last_used < '2023-10-01' THEN 'Declining'
        WHEN last_used < '2024-07-02' THEN 'Mature'
        ELSE if(uses < 50, 'Emerging', 'Growing')
    END AS tag_lifecycle_stage
FROM tag
