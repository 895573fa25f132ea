SELECT 'silver' AS layer, 'retail_silver_customers' AS model, count(*) AS row_count,
    NULL::BIGINT AS distinct_orders
FROM silver_customers
UNION ALL SELECT 'silver', 'retail_silver_geolocation', count(*), NULL
FROM silver_geolocation
UNION ALL SELECT 'silver', 'retail_silver_order_items', count(*), count(DISTINCT order_id)
FROM silver_order_items
UNION ALL SELECT 'silver', 'retail_silver_payments', count(*), count(DISTINCT order_id)
FROM silver_payments
UNION ALL SELECT 'silver', 'retail_silver_reviews', count(*), count(DISTINCT order_id)
FROM silver_reviews
UNION ALL SELECT 'silver', 'retail_silver_orders', count(*), count(DISTINCT order_id)
FROM silver_orders
UNION ALL SELECT 'silver', 'retail_silver_products', count(*), NULL
FROM silver_products
UNION ALL SELECT 'silver', 'retail_silver_sellers', count(*), NULL
FROM silver_sellers
UNION ALL SELECT 'gold', 'retail_dim_customer', count(*), NULL
FROM dim_customer
UNION ALL SELECT 'gold', 'retail_dim_date', count(*), NULL
FROM dim_date
UNION ALL SELECT 'gold', 'retail_fact_sales', count(*), count(DISTINCT order_id)
FROM fact_sales
UNION ALL SELECT 'gold', 'retail_fact_payments', count(*), count(DISTINCT order_id)
FROM fact_payments
UNION ALL SELECT 'gold', 'retail_fact_reviews', count(*), count(DISTINCT order_id)
FROM fact_reviews
UNION ALL SELECT 'gold', 'retail_fact_logistics', count(*), count(DISTINCT order_id)
FROM fact_logistics
UNION ALL SELECT 'gold', 'retail_dim_product', count(*), NULL
FROM keyed_dimensions WHERE dimension = 'product'
UNION ALL SELECT 'gold', 'retail_dim_seller', count(*), NULL
FROM keyed_dimensions WHERE dimension = 'seller'
UNION ALL SELECT 'gold', 'retail_dim_geolocation', count(*), NULL
FROM keyed_dimensions WHERE dimension = 'geolocation'
