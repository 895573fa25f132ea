SELECT
    tag AS tag_name,
    if(u.tag IS NULL, 'Genome System', if(g.tag IS NULL, 'User Generated', 'Both')) AS tag_source,
    len(string_split(tag, ' '))::INT AS word_count,
    CASE
        WHEN tag SIMILAR TO '[0-9]{4}s?' THEN 'Decade/Year'
        WHEN tag SIMILAR TO 'action|comedy|drama|thriller|horror|sci-fi|romance|documentary|'
            || 'fantasy|mystery|animation|adventure|crime|war|western|musical|film-noir|children'
            THEN 'Genre'
        WHEN tag SIMILAR TO 'dark|funny|sad|scary|intense|light|depressing|heartwarming|'
            || 'suspenseful|emotional' THEN 'Mood/Tone'
        WHEN contains(tag, 'based on') THEN 'Adaptation'
        WHEN regexp_matches(tag, 'director|actor|actress|star') THEN 'People'
        WHEN regexp_matches(tag, 'twist|ending|plot') THEN 'Story Element'
        WHEN regexp_matches(tag, 'visual|cinematography|effects') THEN 'Technical'
        ELSE 'Descriptive'
    END AS tag_category,
    CASE
        WHEN tag SIMILAR TO 'great|excellent|amazing|brilliant|masterpiece|classic|perfect|best|'
            || 'favorite|love' THEN 'Positive'
        WHEN tag SIMILAR TO 'bad|terrible|boring|awful|worst|hate|overrated|disappointing'
            THEN 'Negative'
        ELSE 'Neutral/Descriptive'
    END AS tag_sentiment
FROM (SELECT DISTINCT tag FROM silver_tags) u
FULL JOIN (SELECT DISTINCT tag FROM silver_genome_tags) g USING (tag)
