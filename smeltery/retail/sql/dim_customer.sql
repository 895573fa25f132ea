SELECT
    md5(c.customer_id) AS customer_key,
    c.*,
    min(order_purchase_timestamp) AS first_order_date,
    max(order_purchase_timestamp) AS last_order_date,
    count(*) AS total_orders,
    (last_order_date::DATE - first_order_date::DATE)::INT AS customer_tenure_days,
    if(last_order_date >= DATE '2023-09-30', 'Active', 'Inactive') AS customer_status
FROM silver_customers c JOIN silver_orders USING (customer_id)
GROUP BY 1, 2, 3, 4, 5, 6
