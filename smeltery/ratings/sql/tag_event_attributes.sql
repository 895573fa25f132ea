SELECT
    user_id, movie_id,
    strftime(tagged_date, '%Y%m%d')::INT AS date_key,
    tag, tag_original, tag_type, tagged_at, tagged_date,
    ['Single Word', 'Two Words', 'Multi Word'][least(tag_word_count, 3)] AS tag_complexity
FROM silver_tags
