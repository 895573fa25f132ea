WITH point AS (
    SELECT DISTINCT
        lpad(geolocation_zip_code_prefix::VARCHAR, 5, '0') AS zip,
        trim(geolocation_city, ' ') AS city,
        upper(trim(geolocation_state, ' ')) AS state,
        try_cast(geolocation_lat::VARCHAR AS DECIMAL(11, 8)) AS lat,
        try_cast(geolocation_lng::VARCHAR AS DECIMAL(11, 8)) AS lng
    FROM shop_directory
    WHERE source_file = 'geolocation.csv'
)
SELECT DISTINCT ON (zip)
    zip AS geolocation_zip_code_prefix,
    median(lat::DOUBLE) AS geolocation_lat,
    median(lng::DOUBLE) AS geolocation_lng,
    translate(lower(city), 'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc')
        AS geolocation_city,
    city AS geolocation_city_original,
    state AS geolocation_state,
    count(*) AS duplicate_count
FROM point
WHERE zip != '' AND city != '' AND state != '' AND lat BETWEEN -34 AND 5 AND lng BETWEEN -74 AND -34
GROUP BY zip, city, state
ORDER BY zip, duplicate_count DESC, city, state
