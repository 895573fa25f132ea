SELECT 'order_items' AS model, 'price' AS column_name, 'mean_between' AS check_name,
    avg(price) AS observed, ifnull(observed BETWEEN 50 AND 200, false) AS passed
FROM silver_order_items
UNION ALL
SELECT 'geolocation', 'geolocation_lat', 'not_constant',
    max(geolocation_lat) - min(geolocation_lat), count(DISTINCT geolocation_lat) > 1
FROM silver_geolocation
UNION ALL
SELECT 'geolocation', 'geolocation_lng', 'not_constant',
    max(geolocation_lng) - min(geolocation_lng), count(DISTINCT geolocation_lng) > 1
FROM silver_geolocation
UNION ALL
SELECT 'orders', 'order_purchase_timestamp', 'recency',
    DATE '2024-09-30' - max(order_purchase_timestamp)::DATE AS age, ifnull(age <= 30, false)
FROM silver_orders
UNION ALL
SELECT 'customers', 'customer_zip_code_prefix', 'column_type', NULL,
    typeof(max(customer_zip_code_prefix)) = 'VARCHAR'
FROM silver_customers
UNION ALL
SELECT 'order_items', 'shipping_limit_date', 'column_type', NULL,
    typeof(max(shipping_limit_date)) = 'TIMESTAMP'
FROM silver_order_items
