SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = keep_id AS kept,
    sha256(lowered) AS text_sha256
FROM (
    SELECT doc_id, translate(ifnull(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)
WINDOW same_text AS (PARTITION BY lowered)
