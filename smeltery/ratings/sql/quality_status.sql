SELECT
    user_id, movie_id, timestamp_unix, rating,
    (row_number() OVER (PARTITION BY user_id, movie_id, timestamp_unix ORDER BY rating DESC))::INT
        AS duplicate_rank,
    duplicate_rank != 1 AS is_duplicate,
    CASE
        WHEN list_count([user_id, movie_id, timestamp_unix, rating]) < 4
            THEN 'CRITICAL: Missing Required Field'
        WHEN 0 IN (user_id, movie_id) THEN 'CRITICAL: Empty/Zero ID'
        WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'ERROR: Rating Out of Range'
        WHEN timestamp_unix NOT BETWEEN 1 AND 1727740799 THEN 'ERROR: Invalid Timestamp'
        ELSE if(is_duplicate, 'WARNING: Duplicate Record', 'VALID')
    END AS data_quality_status
FROM movie_ratings
