SELECT
    'product' AS dimension,
    product_id AS natural_id,
    md5(product_id) AS surrogate_key,
    product_category_name AS category,
    NULL AS zip_code_prefix,
    NULL AS city,
    NULL AS state,
    product_length_cm::DOUBLE * product_height_cm * product_width_cm AS volume_cm3
FROM silver_products
UNION ALL
SELECT 'seller', id, md5(id), NULL, zip, city, state, NULL
FROM silver_sellers s (id, zip, state, city)
UNION ALL
SELECT 'geolocation', zip, md5(concat_ws('-', zip, city, state)), NULL, zip, city, state, NULL
FROM silver_geolocation g (zip, lat, lng, city, original, state)
