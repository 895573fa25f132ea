SELECT DISTINCT ON (customer_id)
    customer_id,
    customer_unique_id,
    d.customer_zip_code_prefix::VARCHAR AS customer_zip_code_prefix,
    lower(trim(d.customer_city, ' ')) AS customer_city,
    upper(trim(d.customer_state, ' ')) AS customer_state
FROM shop_directory d
WHERE source_file = 'customers.csv' AND customer_id || customer_unique_id IS NOT NULL
ORDER BY ALL
