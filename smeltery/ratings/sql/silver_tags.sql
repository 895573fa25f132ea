WITH event AS (
    SELECT DISTINCT *, regexp_replace(tag, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name FROM movie_tags
)
SELECT
    user_id, movie_id,
    lower(name) AS tag,
    name AS tag_original,
    length(name)::INT AS tag_length,
    (tag_length - length(replace(name, ' ', '')) + 1)::INT AS tag_word_count,
    if(lower(name) SIMILAR TO '[0-9]{4}s?', 'decade',
        if(lower(name) SIMILAR TO 'action|comedy|drama|thriller|horror|sci-fi|romance',
            'genre', 'descriptive')) AS tag_type,
    if(timestamp_unix BETWEEN -62135596800 AND 253402300799,
        make_timestamp(timestamp_unix * 1000000), NULL) AS tagged_at,
    tagged_at::DATE AS tagged_date,
    tag_length > 100 AS is_tag_too_long,
    name NOT SIMILAR TO '[[:word:][:space:]-]*' AS has_special_chars
FROM event
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND length(name) > 2
