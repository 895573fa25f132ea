SELECT
    md5(order_id) AS logistics_key,
    order_id,
    md5(customer_id) AS customer_key,
    bought AS order_purchase_timestamp,
    came AS order_delivered_customer_date,
    due AS order_estimated_delivery_date,
    date_diff('hour', bought, approved) AS approval_time_hours,
    (shipped::DATE - approved::DATE)::INT AS carrier_processing_days,
    (came::DATE - shipped::DATE)::INT AS delivery_days,
    (came::DATE - bought::DATE)::INT AS total_delivery_days,
    (due::DATE - came::DATE)::INT AS delivery_vs_estimate_days,
    if(came > due, 'Delayed', 'On Time') AS delivery_status
FROM silver_orders o (order_id, customer_id, status, bought, approved, shipped, came, due)
WHERE status = 'DELIVERED'
