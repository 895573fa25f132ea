WITH kept (id, local, name, description, photos, weight, x, y, z) AS (
    SELECT DISTINCT ON (product_id) * FROM shop_products WHERE product_id IS NOT NULL ORDER BY ALL
), named AS (
    SELECT
        *,
        weight + x + y + z IS NOT NULL AS measured,
        coalesce((
            SELECT min(lower(trim(product_category_name_english, ' ')))
            FROM shop_directory
            WHERE source_file = 'category_translation.csv'
                AND lower(trim(product_category_name, ' ')) = lower(trim(local, ' '))
        ), lower(trim(local, ' ')), 'uncategorized') AS category
    FROM kept
), filled (id, category, photos, name, description, weight, x, y, z) AS (
    SELECT id, category, coalesce(photos, 0), coalesce(
        COLUMNS('^(name|description|weight|x|y|z)$'),
        avg(if(measured, COLUMNS('^(name|description|weight|x|y|z)$'), NULL))
            OVER (PARTITION BY category),
        avg(COLUMNS('^(name|description|weight|x|y|z)$')) OVER ())
    FROM named
), bounded AS (
    SELECT
        *,
        if(weight < 10, 10, if(weight > 50000, 50000, weight)) AS grams,
        [if(s <= 0, 1, if(s > 200, 200, s)) FOR s IN [x, y, z]] AS sizes
    FROM filled
)
SELECT
    id AS product_id,
    category AS product_category_name,
    round(name)::BIGINT AS product_name_length,
    round(description)::BIGINT AS product_description_length,
    round(photos)::BIGINT AS product_photos_qty,
    grams::VARCHAR::DECIMAL(10, 2) AS product_weight_g,
    sizes[1]::VARCHAR::DECIMAL(10, 2) AS product_length_cm,
    sizes[2]::VARCHAR::DECIMAL(10, 2) AS product_height_cm,
    sizes[3]::VARCHAR::DECIMAL(10, 2) AS product_width_cm,
    (sizes[1] * sizes[2] * sizes[3])::VARCHAR::DECIMAL(15, 2) AS product_volume_cm3,
    category = 'uncategorized' AS is_uncategorized,
    (grams, sizes) IS DISTINCT FROM (weight, [x, y, z]) AS has_outlier_dimensions
FROM bounded
