WITH longest AS (
    SELECT DISTINCT ON (tag_id) tag_id, regexp_replace(tag, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name
    FROM movie_catalog
    WHERE source_file = 'genome-tags.csv' AND tag_id IS NOT NULL
    ORDER BY length(name) DESC, name
)
SELECT
    tag_id,
    lower(name) AS tag,
    name AS tag_original,
    length(name)::INT AS tag_length,
    tag_length > 100 AS is_tag_too_long,
    name NOT SIMILAR TO '[[:word:][:space:]-]*' AS has_special_chars
FROM longest
WHERE length(name) > 1
