WITH per_id AS (
    SELECT DISTINCT ON (id)
        trim(seller_id, ' ') AS id,
        lpad(seller_zip_code_prefix::VARCHAR, 5, '0') AS zip,
        regexp_replace(lower(trim(seller_city, ' ')), '[[:space:]]+', ' ', 'g') AS city,
        upper(trim(seller_state, ' ')) AS state
    FROM shop_directory
    WHERE source_file = 'sellers.csv' AND id || zip || city || state IS NOT NULL
    ORDER BY ALL
)
SELECT id AS seller_id, zip AS seller_zip_code_prefix, state AS seller_state, city AS seller_city
FROM (SELECT DISTINCT ON (zip) * FROM per_id ORDER BY id)
WHERE id != '' AND city != '' AND zip >= '01000' AND state IN string_split(
    'AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO', ' ')
