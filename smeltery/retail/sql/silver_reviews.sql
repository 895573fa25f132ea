WITH review AS (
    SELECT
        *,
        [if(lower(trim(t, ' ')) IN ('', 'na', 'n/a', 'null', 'none'), NULL, trim(t, ' '))
            FOR t IN [review_comment_title, review_comment_message]] AS texts,
        [if(regexp_full_match(t, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND t >= '0001',
            try_strptime(t, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL)
            FOR t IN [review_creation_date, review_answer_timestamp]] AS times
    FROM shop_reviews
    WHERE review_id || order_id IS NOT NULL AND review_score IN (1, 2, 3, 4, 5)
)
SELECT DISTINCT ON (review_id)
    review_id,
    order_id,
    review_score::INT AS review_score,
    texts[1] AS review_comment_title,
    texts[2] AS review_comment_message,
    times[1] AS review_creation_date,
    times[2] AS review_answer_timestamp
FROM review
WHERE times[1] IS NOT NULL
ORDER BY times[1] DESC, times[2] DESC, order_id, review_score, texts[1], texts[2]
